import os
from collections import defaultdict
from hashlib import sha256

import pytest
import sentencepiece
from tokenizers import Tokenizer

from service_adoption.llm import alignment
from tests.llm.rows import SENTENCE, documents, odd_texts, with_clashing_columns

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def brute_force(docs):
    """Compares every pair of byte ranges, with the original libraries' tokens."""
    a_model, b_model = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a_model.encode_special_tokens = True
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}

    def ranges(tokens):
        end = 0
        for i, data in tokens:
            yield i, end, end + len(data)
            end += len(data)

    rows, holding = [], defaultdict(set)
    for row, (doc, text) in enumerate(docs):
        whole = b" " + (text or "").encode()
        a = [(i, bytes(letters[c] for c in a_model.id_to_token(i))) for i in a_model.encode(" " + (text or ""), add_special_tokens=False).ids]
        pieces = [(i, b_model.id_to_piece(i)) for i in b_model.encode(text or "")]
        b = [(i, bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]
        if not text or b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            rows.append((doc, 0, 0, 0, [], ""))
            continue
        a, b = list(ranges(a)), list(ranges(b))
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        for pair in links:
            holding[pair].add(row)
        shared = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = ["|".join(",".join(str(i) for i, s, e in own if low <= s and e <= high) for own in (a, b)) for low, high in zip([0, *shared], shared)]
        rows.append((doc, len(a), len(b), len(groups), links, sha256(";".join(groups).encode()).hexdigest()))
    highest = defaultdict(int)
    for (i, _), own in holding.items():
        highest[i] = max(highest[i], len(own))
    return sorted((doc, n_a, n_b, groups, len(links), sum(len(holding[p]) == highest[p[0]] for p in links),
                   sum(len(holding[p]) for p in links), digest) for doc, n_a, n_b, groups, links, digest in rows)


@pytest.mark.parametrize("limits", [{}, {"BLOCK_LINKS": 40, "AT_ONCE": 3, "REMEMBERED": 5}])
def test_equals_brute_force(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(alignment, name, value)
    texts = [(i, t) for i, t in odd_texts() if i != 5] + [
        (20, "word " * 300), (21, " leading, trailing  and   inner spaces "), (22, "tabs\tand\r\nlines\n\n  indented"),
        (23, "special <|endoftext|> </s> <s> <unk> <0x41> strings"), (24, "a mark ▁ of its own"), (25, "\u0000 nul ﻿ bom ​"),
        (26, "antidisestablishmentarianism's 1234567 don't"), (27, "क्ष \U0001f469‍\U0001f4bb é"), (28, SENTENCE + " " + SENTENCE), (29, "=" * 500)]
    docs = with_clashing_columns(documents(spark, texts), "pair", "block", "documents").repartition(3)
    got = alignment.align_documents(docs, *FILES)
    assert sorted(map(tuple, got.collect())) == brute_force(texts)


def test_long_texts_and_no_documents(spark):
    docs = documents(spark, [(1, "word " * 30_000), (2, " " * 300_000), (3, "x" * 300_000), (4, None)])
    got = {r.doc_id: r for r in alignment.align_documents(docs, *FILES).collect()}
    assert got[1].n_groups >= 30_000 and got[2].n_links > 0 and got[3].n_links > 0 and got[4].n_a == 0
    assert alignment.align_documents(docs.limit(0), *FILES).count() == 0
