"""Token alignment against a comparison of all tokens with all, on small made-up texts."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from churnwise.llm import token_alignment

TEXTS = [
    None, "", " ", "one", "don't stop  here\n\nnow \t x", "naïve 日本語のテキスト 😀 a", "has a ▁ mark", "x" * 1500, "<|endoftext|> <s> </s>",
    "1234567890 12,5 ... !?", " leading and trailing ", "one", "İstanbul \x00 \x1f end", "word " * 300, "日本" * 300,
]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with repeated and null ids, and columns whose names the operator uses inside."""
    rows = [(i, t, 1, "x") for i, t in enumerate(TEXTS)] + [(3, "one", None, None), (None, "two words", 2, "y")]
    return spark.createDataFrame(rows, "doc_id long, text string, links int, key string").repartition(3)


def token_bytes(aligner, text):
    a, b = aligner.a.encode(" " + text, add_special_tokens=False).ids, aligner.b.encode(text)
    return [(i, aligner.a_bytes[i]) for i in a], [(i, aligner.b_bytes[i]) for i in b]


def spans(tokens):
    ends = np.cumsum([len(part) for _, part in tokens]).tolist()
    return [(i, end - len(part), end) for (i, part), end in zip(tokens, ends)]


def by_comparing_all(aligner, texts):
    """Per text its sizes, groups and links, found by comparing every token with every other."""
    found = []
    for text in texts:
        a, b = token_bytes(aligner, text) if text else ([], [])
        if not b"".join(x for _, x in a) == b"".join(x for _, x in b) == (" " + text).encode() or not text:
            found.append(((0, 0, 0, 0), "", []))
            continue
        a, b = spans(a), spans(b)
        cuts = sorted({end for *_, end in a} & {end for *_, end in b})
        groups = [[[i for i, _, e in side if low < e <= high] for side in (a, b)] for low, high in zip([0, *cuts], cuts)]
        written = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
        links = [(i, j) for i, s, e in a for j, t, f in b if max(s, t) < min(e, f)]
        found.append(((len(a), len(b), len(cuts), len(links)), written, links))
    return found


@pytest.mark.parametrize("broadcast_pairs", [token_alignment.BROADCAST_PAIRS, 0])
def test_alignment_equals_comparing_all_tokens(docs, files, broadcast_pairs):
    aligner = token_alignment.Aligner(*(open(f, "rb").read() for f in files))
    rows = docs.select("doc_id", "text").collect()
    expected = by_comparing_all(aligner, [r["text"] or "" for r in rows])
    counts = Counter(link for *_, links in expected for link in links)
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    wanted = Counter(
        (r["doc_id"], *sizes, sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), written)
        for r, (sizes, written, links) in zip(rows, expected)
    )
    found = token_alignment.add_link_counts(token_alignment.align_tokens(docs, *files), broadcast_pairs)
    columns = ["doc_id", *token_alignment.SIZES, *token_alignment.SUMS, "groups"]
    assert Counter(map(tuple, found.select(*columns).collect())) == wanted


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 400), min_size=1, unique=True), st.lists(st.integers(1, 400), unique=True))
def test_cuts_are_all_common_ends(a, b):
    a, b = (np.array(sorted({*x, 401})) for x in (a, b))
    assert a[token_alignment.shared_cuts(a, b)].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def test_no_texts(spark, docs, files):
    assert token_alignment.add_link_counts(token_alignment.align_tokens(docs.limit(0), *files)).count() == 0


def test_links_are_counted_in_small_batches(spark, monkeypatch):
    from churnwise.llm import token_alignment

    name, seen, add = "spark.sql.execution.arrow.maxRecordsPerBatch", [], token_alignment.with_sent_counts
    monkeypatch.setattr(token_alignment, "with_sent_counts", lambda *a: seen.append(int(spark.conf.get(name))) or add(*a))
    before = spark.conf.get(name)
    pairs = [(1 << 32) | 5, (2 << 32) | 5]
    texts = spark.createDataFrame([(1, b"a", [pairs[0], pairs[0], pairs[1]]), (2, b"b", [])], "id long, text_key binary, links array<long>")
    found = sorted((r["id"], r["n_best"], r["count_sum"]) for r in token_alignment.add_link_counts(texts).collect())
    assert found == [(1, 2, 5), (2, 0, 0)]
    assert seen == [token_alignment.ROWS] and spark.conf.get(name) == before
