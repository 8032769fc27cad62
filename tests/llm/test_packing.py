"""Packed pieces against the tokenizer's own ids."""

import os
from collections import defaultdict

import numpy as np
import pytest

from gapwise.llm.packing import pack

tokenizers = pytest.importorskip("tokenizers")


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
def test_every_token_lies_in_one_piece(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    tokenizer = tokenizers.Tokenizer.from_file(path)
    texts = {1: None, 2: "", 3: "Straße, it's\tÉcole. é ÇA", 4: "word " * 9000, 5: "a\n\nb 12 <p>"} | {k: f"text {k} " * k for k in range(6, 90)}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), path, windows=4).collect():
        pieces[r.doc_id].append((r.start, bytes(r.ids)))
        sequences[r.sequence_id].append((r.offset, r.length))
    for key, text in texts.items():
        want = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        assert b"".join(ids for _, ids in sorted(pieces[key])) == want
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 4096
