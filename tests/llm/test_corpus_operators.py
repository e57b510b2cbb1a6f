"""Corpus operators against brute-force versions, on small made-up texts."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from churnwise.llm import (
    decontamination,
    near_duplicates,
    personal_data,
    quality,
    repeated_bytes,
    repeated_passages,
    secrets,
    sentence_pieces,
    token_counts,
)
from churnwise.llm.main_text import extract_main_text, main_text
from churnwise.llm.spans import written

WORD = re.compile(r"[^\x20\x09-\x0D]+")
random.seed(7)
VOCABULARY = ["".join(random.choices("abcdefgé", k=random.randint(2, 7))) for _ in range(400)]


def prose(words: int) -> str:
    return " ".join(random.choices(VOCABULARY, k=words))


SHARED = prose(60)
TEXTS = [
    None, "", " \n ", "one", "a" * 3000, "ab " * 400, SHARED, SHARED, prose(80) + " " + SHARED + "\n" + prose(20),
    prose(300), "İ ß 日本語 <|endoftext|> don't  ▁x \x00", SHARED.replace(" ", "  "), SHARED + " " + SHARED,
]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with null and repeated ids, and columns whose names the operators use inside."""
    rows = [(i, t, "xx", "k", 1) for i, t in enumerate(TEXTS)] + [(None, SHARED, None, None, None), (6, SHARED, "xx", "k", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, key string, id int").repartition(3)


def by_text(result, docs):
    """Collected rows with their text; ids are told apart by what the test needs."""
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    return [(texts[r["doc_id"]], r) for r in result.collect()]


def test_token_counts_equal_the_library(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for text, row in by_text(token_counts.count_tokens(docs, path), docs):
        assert row["n_tokens"] == len(library.encode(text, add_special_tokens=False).ids)
        assert row["n_bytes"] == len(text.encode())


def test_piece_ids_equal_the_library(docs):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for text, row in by_text(sentence_pieces.encode_and_decode(docs, path), docs):
        assert row["token_ids"] == library.encode(text)
        assert row["decoded"] == library.decode(row["token_ids"])


def test_personal_data_spans(spark):
    # Made-up addresses and numbers.
    rows = [(1, "😀 mail a.b@c.org_d@e.fr, 1.2.3.4.5 and 300.1.1.1; card 4111 1111 1111 1111, call +1 (555) 555-0100."), (2, None)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r["doc_id"]: r["s"] for r in found.select("doc_id", written(F.col("base")).alias("s")).collect()}
    assert got[2] == ""
    matches = [("email", "a.b@c.org"), ("email", "_d@e.fr"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 555-0100")]
    places = [(kind, rows[0][1].index(m), len(m)) for kind, m in matches]
    assert got[1] == ",".join(f"{kind}:{at}:{at + size}" for kind, at, size in places)


def test_votes_of_a_reliable_majority_win():
    belief = personal_data.estimate([((1, 1, 1), 50), ((-1, 0, -1), 60), ((1, 0, -1), 5)])
    assert belief[1, 1, 1] > 0.9 > 0.1 > belief[-1, 0, -1]


def test_secrets_are_found_and_redacted(spark):
    # Made-up credentials.
    token = "".join(random.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=40))
    rows = [(1, f"api_key = 'abcdefghijkl' AKIA{'Q1' * 8} {'0f' * 10} x"), (2, f"see {token} here"), (3, "secret: short"), (4, None), (5, f"id {'z' * 30}1 ok")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: [s["kind"] for s in r["spans"]] for r in secrets.find_secrets(docs).collect()}
    assert found == {1: ["assign", "access", "hex"], 2: ["random"], 3: [], 4: [], 5: []}
    texts = {r["doc_id"]: r["text"] for r in secrets.redact_secrets(docs).collect()}
    assert texts == {1: "[SECRET]' [SECRET] [SECRET] x", 2: "see [SECRET] here", 3: rows[2][1], 4: None, 5: rows[4][1]}


def test_main_text_leaves_out_side_elements(spark):
    page = (
        "<html><head><title>T</title><script>var a='<p>no</p>';</script></head><body><nav><a href=/>Home</a></nav>"
        "<div class='cookie-notice'>We use cookies</div><article><h1>Head&amp;line</h1><p>A long  first\n paragraph, <b>bold</b>ly told."
        "<p>Short.</article><div id=comments><p>First comment!</p></div><footer>&copy; us</footer></body></html>"
    )
    assert main_text(page) == "Head&line A long first paragraph, boldly told. Short."
    rows = spark.createDataFrame([(1, "u", None), (2, None, "<nav>x</nav>")], "page_id long, url string, html string")
    assert [r["text"] for r in extract_main_text(rows).collect()] == ["", ""]


@pytest.mark.parametrize("wrapper", ["div class='content with-sidebar'", "form action='/'", "div class='sidebar'", "div id='page' class='has-header'"])
def test_an_element_around_the_article_is_no_side_element(wrapper):
    article = "<h1>Title</h1><p>A paragraph of the article.</p><section id='discussion'><p>What it means.</p></section>"
    side = "<div class='sidebar'><p>Other news.</p></div><div id='comments'><article><p>First comment!</p></article></div>"
    page = f"<body><nav>Home</nav><{wrapper}><article>{article}</article>{side}</{wrapper.split()[0]}><footer>End</footer></body>"
    assert main_text(page) == "Title A paragraph of the article. What it means."
    page = f"<body><nav>Home</nav><{wrapper}>{article.replace('section', 'div').replace('discussion', 'meaning')}</{wrapper.split()[0]}></body>"
    assert main_text(page) == "Title A paragraph of the article. What it means."


@pytest.mark.parametrize("element", ["article", "main", "div"])
def test_short_paragraphs_far_from_the_longest_are_kept(element):
    texts = [prose(20) for _ in range(5)] + [prose(1000)] + [prose(20) for _ in range(5)]
    paragraphs = "".join(f"<div><p>{t}</p></div>" for t in texts)
    page = f"<body><nav>Home</nav><div><a href='/'>Start</a></div><{element}><header>By us</header>{paragraphs}</{element}><div>Imprint</div><footer>End</footer></body>"
    assert main_text(page).removeprefix("By us ") == " ".join(texts)


def test_items_inside_long_documents_are_found(spark):
    items = [(i, prose(30)) for i in range(20)] + [(99, "too short"), (98, None)]
    rows = [(i, prose(2000) + " " + text.upper() + "! " + prose(500)) for i, text in items[:10]]
    rows += [(50, items[12][1].rsplit(" ", 5)[0]), (51, items[13][1].rsplit(" ", 8)[0]), (52, None), (53, prose(100))]
    found = decontamination.find_contamination(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(i, i) for i in range(10)} | {(50, 12)}


def removed_words(texts, length):
    words = [WORD.findall(t) for t in texts]
    seen = Counter(tuple(w[i : i + length]) for w in words for i in range(len(w) - length + 1))
    out = []
    for w in words:
        covered = {k for i in range(len(w) - length + 1) if seen[tuple(w[i : i + length])] > 1 for k in range(i, i + length)}
        out.append((len(w), len(covered), " ".join(x for i, x in enumerate(w) if i not in covered)))
    return out


def test_repeated_passages_equal_brute_force(docs):
    texts = [r["text"] or "" for r in docs.collect()]
    got = repeated_passages.remove_repeated_passages(docs).collect()
    assert sorted((r["n_words"], r["n_removed"], r["kept"]) for r in got) == sorted(removed_words(texts, 35))


def test_repeated_bytes_equal_brute_force(spark):
    base = "".join(random.choices("abcé ", k=2000))
    rows = [(i, "".join(base[a : a + 150] for a in random.choices(range(1800), k=5))) for i in range(60)]
    rows += [(100, "a" * 1000), (101, None), (102, base), (None, base)]
    seen, expected = set(), []
    for key, data in sorted((-1 if i is None else i, (t or "").encode()) for i, t in rows):
        covered = set()
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                covered.update(range(k, k + 100))
            seen.add(data[k : k + 100])
        expected.append((key, len(covered), bytes(x for i, x in enumerate(data) if i not in covered)))
    got = repeated_bytes.remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert sorted((-1 if r["doc_id"] is None else r["doc_id"], r["n_removed"], bytes(r["kept"])) for r in got) == expected


def test_near_duplicates_form_classes(spark):
    first, second = prose(200).split(), prose(200)
    changed = [*first[:50], "new", *first[51:]]
    moved = first[100:] + first[:100]
    rows = [(1, " ".join(first)), (2, " ".join(changed)), (3, second), (4, second), (5, " ".join(moved)), (6, None), (7, ""), (None, prose(90))]
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    classes = defaultdict(set)
    for r in found.collect():
        classes[r["class_id"]].add(r["doc_id"])
    assert sorted(map(sorted, (c for c in classes.values() if None not in c))) == [[1, 2], [3, 4], [5], [6, 7]]


def test_pairs_are_found_among_texts_with_a_long_common_passage(spark):
    def words(n):
        return " ".join(f"w{random.getrandbits(40)}" for _ in range(n))

    common, rows = words(260), []
    for pair in range(600):
        shared = words(15)
        rows += [(2 * pair + i, f"{common} {shared} {words(30)}") for i in range(2)]
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["class_id"] for r in found.collect()} == {i: i - i % 2 for i in range(1200)}


def test_quality_measures_equal_brute_force(docs):
    for text, row in by_text(quality.assess(docs), docs):
        words, places = WORD.findall(text), defaultdict(list)
        for i in range(len(words) - 2):
            places[tuple(words[i : i + 3])].append(i)
        repeated = {k for at in places.values() if len(at) > 1 for i in at for k in (i, i + 1, i + 2)}
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
        if len(words) < 50:
            assert row["base_failed"] and not row["kept"]


def test_a_third_of_junk_does_not_move_the_reference(spark):
    # Made-up junk: words with symbols behind them.
    rows = [(i, prose(400), "xx") for i in range(40)] + [(100 + i, prose(400).replace(" ", "%%% "), "xx") for i in range(20)]
    verdicts = quality.assess(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert {r["doc_id"] for r in verdicts if r["kept"]} == set(range(40))


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert quality.assess(none).count() == 0
    assert secrets.find_secrets(none).count() == 0
    assert personal_data.find_personal_data(none).count() == 0
    assert near_duplicates.near_duplicate_classes(none).count() == 0
    assert repeated_passages.remove_repeated_passages(none).count() == 0
    assert repeated_bytes.remove_repeated_bytes(none).count() == 0
    assert decontamination.find_contamination(none, none, item_id_col="doc_id").count() == 0


def test_digests_follow_the_ids(spark):
    encoded = spark.createDataFrame([(1, [5, 17], "ab"), (2, [], "")], "doc_id long, token_ids array<int>, decoded string")
    rows = sentence_pieces.digests(encoded).collect()
    assert [r["ids_sha256"] for r in rows] == [hashlib.sha256(x).hexdigest() for x in (b"5,17", b"")]


def test_sketches_are_made_of_a_bounded_number_of_words():
    import pyarrow as pa

    from churnwise.llm import near_duplicates

    words = [[7 * i + k for k in range(1000)] for i in range(600)]
    batch = pa.record_batch([pa.array([bytes([i % 256, i // 256]) for i in range(600)]), pa.array(words, pa.list_(pa.int64()))], ["key", "words"])
    found = list(near_duplicates.sketch_batches([batch]))
    assert [b.num_rows for b in found] == [250, 250, 100]
    alone = [next(near_duplicates.sketch_batches([batch.slice(i, 1)])) for i in (0, 250, 599)]
    assert [b.to_pylist()[0] for b in alone] == [found[0].to_pylist()[0], found[1].to_pylist()[0], found[2].to_pylist()[-1]]
