"""Reading inputs and writing the lake: table files, catalog tables, manifests, landings."""
