"""Folder-level jobs: each reads the input tables of one data folder, runs the
operators, writes what it must and returns its result as a DataFrame.

Every job takes ``(spark, data_dir)`` first; everything else has a default.
"""
