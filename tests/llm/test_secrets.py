"""Random strings among identifiers."""

import os

from pricelake.llm import secrets


def test_random_letters_are_no_identifiers():
    """The credentials are made up for the test."""
    encoding = secrets.vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    for s in ("qzvkxjwmhrtbpfgd", "xkqv-zjwm-hrtb-pfgd", "QXZKV-JWMHR-TBPFG-DNCLY"):
        assert secrets.random_spans(f"key {s} here", encoding) == [(4, 3, 4 + len(s))]
    for s in ("2024-01-02-12-33-44", "src/lib/io/fs/cb/ctx", "a/b/c/d/e/f/g/h/i", "getHttpUrlById_v_1_2_3", "an-ordinary-identifier"):
        assert secrets.random_spans(s, encoding) == []
