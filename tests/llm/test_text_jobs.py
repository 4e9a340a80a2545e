"""Every text job against a plain version, on small rows with the odd cases among them.

All texts are made up for the tests.
"""

import json
import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetlake.llm import (decontamination, language, near_duplicates, packing, quality, substring_trees, suffix_arrays,
                           token_files, tool_calls, vector_search)
from fleetlake.llm.repeats import covered, sorted_groups
from fleetlake.llm.tokens import Encoder, encoder, tokenizer_json
from tests.llm import plain

RNG = random.Random(5)
WORDS = ["".join(RNG.choices("abcdeéß", k=RNG.randint(1, 6))) for _ in range(300)]


def prose(n: int) -> str:
    return " ".join(RNG.choices(WORDS, k=n))


SHARED = prose(45)


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    base = prose(120).split(" ")
    docs = {i: prose(RNG.randint(5, 150)) for i in range(20)}
    docs |= {100 + i: " ".join(base[:3 * i] + ["x"] + base[3 * i + 1:]) for i in range(12)}  # near copies
    docs |= {200 + i: f"{prose(15)}\n{SHARED}\t{prose(15 + i)}" for i in range(6)}
    docs |= {300: docs[3], 301: docs[3], 302: None, 303: "", 304: " \n ", 305: "One", 306: "one", 307: "a b", 308: "zz " * 90}
    return docs | {309: prose(6000), 310: SHARED.upper(), 311: "a  b \n c  <|endoftext|> d\0 e"}


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns that have the names of results, in several partitions."""
    rows = [(doc, text, "x", 1, 2) for doc, text in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, start string, n_words int, id int").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.filter("false")


def test_near_duplicates_match_all_pairs(docs, texts, empty):
    for words in (2, 5):
        rows = near_duplicates.near_duplicate_groups(docs, words).collect()
        assert {r.doc_id: r.component_id for r in rows} == plain.components(texts, words, 80)
        assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    assert near_duplicates.near_duplicate_groups(empty).collect() == []


def test_pairs_among_many_documents_of_one_template_are_found(spark):
    template, rng, texts = prose(200).split(" "), random.Random(8), {}

    def changed(words: list[str], n: int, mark: str) -> list[str]:
        places = set(rng.sample(range(len(words)), n))
        return [f"{word}{mark}" if i in places else word for i, word in enumerate(words)]

    for doc in range(400):
        texts[doc] = " ".join(changed(template, 8, f"-{doc}"))
    for pair in range(8):
        own = changed(template, 8, f"+{pair}")
        texts |= {1000 + 10 * pair + copy: " ".join(changed(own, 4, f"={copy}")) for copy in range(2)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = near_duplicates.near_duplicate_groups(docs, 2).collect()
    expected = plain.components(texts, 2, 80)
    assert all(expected[1001 + 10 * pair] == 1000 + 10 * pair for pair in range(8))
    assert {r.doc_id: r.component_id for r in rows} == expected


def test_decontamination_matches_search_of_every_window(spark, docs, texts, empty):
    items = {1: SHARED, 2: "one", 3: None, 4: "", 5: " ".join(texts[309].split(" ")[50:90]), 6: SHARED[:60], 7: "not there"}
    benchmark = spark.createDataFrame([*items.items(), (1, SHARED), (None, "one")], "item_id long, text string")
    rows = decontamination.contamination(docs, benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, sorted(r["items"])) for r in rows} == plain.hits(texts, items, 13)
    assert all(r.contaminated == (r.n_hit > 0 and 20 * r.n_hit >= r.n_words) for r in rows)
    assert not any(r.n_hit for r in decontamination.contamination(docs, benchmark.filter("false")).collect())
    assert decontamination.contamination(empty, benchmark).collect() == []


def test_index_files_hold_few_of_the_large_segments(spark):
    docs = spark.range(0, 10, 1, 1).select(F.col("id").alias("doc_id"), F.expr("repeat('word ', 900000)").alias("text"))
    index = decontamination.build_index(docs)
    files = [r["count"] for r in index.groupBy(F.input_file_name()).count().collect()]
    assert sum(files) == 10 and max(files) <= decontamination.SEGMENTS_PER_FILE


def test_tasks_keep_no_words_of_the_texts_they_encoded():
    tokenizer = tokenizer_json("byte_bpe_50k.json")
    texts = pa.array([prose(200)])
    batch = pa.RecordBatch.from_arrays([pa.array([1]), pa.array([1]), texts], ["row", "doc_id", "text"])
    for run in (packing._pieces(tokenizer, 0, 2048), token_files._encode(tokenizer, 1, b"")):
        assert sum(part.num_rows for part in run(iter([batch]))) == 1
        assert not encoder(tokenizer).words


def test_proximity_search_lets_words_stand_apart(spark):
    docs = spark.createDataFrame([(1, "red fox x runs"), (2, "red fox runs"), (3, "runs x x red fox")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "red fox runs")], "item_id long, text string")
    for slack, expected in ((0, {2}), (1, {1, 2})):
        found = decontamination.find_passages(decontamination.build_index(docs, slack), items, slack=slack).collect()
        assert {r.doc_id for r in found if r.passages} == expected


def test_passages_and_bytes_match_plain_removal(docs, texts, empty):
    kept = substring_trees.without_repeated_passages(docs, 20).collect()
    assert {r.doc_id: b" ".join(plain.SPACED.findall((r.text or "").encode())) for r in kept} == plain.without_passages(texts, 20)
    kept = suffix_arrays.without_repeated_bytes(docs, 120).collect()
    assert {r.doc_id: bytes(r.kept) for r in kept} == plain.without_bytes(texts, 120)
    assert substring_trees.without_repeated_passages(empty).collect() == []
    assert suffix_arrays.without_repeated_bytes(empty).collect() == []


def test_a_passage_in_many_surroundings_is_spread(docs, texts):
    expected = plain.without_bytes(texts, 120)
    for shard in (0, 3):
        spans = {}
        for r in suffix_arrays.repeated_bytes(docs, 120, shard).collect():
            spans.setdefault(r.doc_id, []).append(r.asDict())
        for doc, text in texts.items():
            data = (text or "").encode()
            gone = covered(spans.get(doc), len(data))
            assert bytes(b for b, g in zip(data, gone) if not g) == expected[doc]


def test_a_row_that_came_twice_is_no_repeat_of_itself(spark):
    docs = spark.createDataFrame([(1, SHARED), (1, SHARED), (None, SHARED)], "doc_id long, text string")
    assert [r.n_removed for r in substring_trees.without_repeated_passages(docs).collect()] == [0, 0, 0]
    assert [r.n_removed for r in suffix_arrays.without_repeated_bytes(docs, 50).collect()] == [0, 0, 0]
    assert sorted(r.kept for r in near_duplicates.near_duplicate_groups(docs).collect()) == [True] * 3


def test_suffix_array_sorts_suffixes():
    rng = np.random.default_rng(1)
    for n, symbols in ((1, 1), (2, 2), (40, 1), (300, 2), (300, 200), (900, 4)):
        text = rng.integers(0, symbols, n).astype(np.uint8)
        data = text.tobytes()
        order = suffix_arrays.suffix_array(text)
        assert order.tolist() == sorted(range(n), key=lambda i: data[i:])
        shared = suffix_arrays.common_prefixes(text, order)
        assert all(len(os.path.commonprefix([data[a:], data[b:]])) == shared[b] for a, b in zip(order, order[1:]))


def test_suffix_arrays_get_small_parts_of_large_batches():
    keys = np.sort(np.random.default_rng(2).integers(0, 400, 3000))
    batch = pa.RecordBatch.from_arrays([pa.array(keys)], ["key"])
    tables = [table["key"].to_pylist() for table in sorted_groups(iter([batch]), "key", 100)]
    assert sum(tables, []) == keys.tolist()
    assert max(map(len, tables)) <= 200
    assert all(a[-1] < b[0] for a, b in zip(tables, tables[1:]))


def test_a_suffix_array_takes_little_memory():
    text = np.random.default_rng(3).integers(97, 120, 200_000).astype(np.uint8)
    tracemalloc.start()
    try:
        suffix_arrays.common_prefixes(text, suffix_arrays.suffix_array(text))
        assert tracemalloc.get_traced_memory()[1] < 60 * len(text)
    finally:
        tracemalloc.stop()


def test_internal_nodes_of_a_small_tree():
    suffixes = [s.split() for s in ("a b c", "a b d", "a e", "f g", "f g")]
    assert sorted(substring_trees.internal_nodes(suffixes)) == [(1, 0, 2), (2, 0, 1), (2, 3, 4)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_remembered_words_give_the_tokenizer_s_ids(texts, name):
    encoder = Encoder(tokenizer_json(name))
    assert encoder.encode(list(texts.values())) == [encoder.ids(text or "") for text in texts.values()]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_are_encoded_once_whatever_follows_them(name):
    encoder = Encoder(tokenizer_json(name))
    encoder.encode(["a word, a word. a word\na word! a word? (a word)"])
    assert [piece for piece in encoder.words if "word" in piece] == [" word"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cut_texts_have_the_tokenizer_s_ids(name):
    # Random strings made up for the test, of characters at which words may or may not end.
    parts = ["a", "Word", "'", "'s", "'RE", "5", "42", "\u00b2", ".", "...", "_", "\u00c9", "\u00d7", "\u0130", "\u0416", "\u0438\u0306",
             "H\u0331", "\u0301", "\u201c", "\u6f22", "\u304b", "\u0628", "\U0001f642", "\u03a3", "\u212a", "<|endoftext|>",
             *" \n\t\r\v\0\x1c\x7f\x85\xa0\u2003\u3000", " ", " ", "  ", "\n\n"]
    rng, content = random.Random(9), json.loads(tokenizer_json(name))
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(5000)]
    for pattern in (content["pre_tokenizer"], {"type": "Whitespace"}):
        encoder = Encoder(json.dumps(content | {"pre_tokenizer": pattern}))
        assert encoder.encode(texts) == [encoder.ids(text) for text in texts]


def test_packing_places_every_token_once(docs, texts, empty):
    tokenizer = tokenizer_json("byte_bpe_50k.json")
    rows = packing.pack_documents(docs, tokenizer, 512).collect()
    encoder, sequences, pieces = Encoder(tokenizer), {}, {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.doc_id, []).append(r)
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 512
    assert pieces.keys() == texts.keys()
    for doc, own in pieces.items():
        ids, own = encoder.ids(texts[doc] or "") + bytes(4), sorted(own, key=lambda r: r.piece)
        assert [r.start for r in own] == [sum(x.length for x in own[:i]) for i in range(len(own))]
        assert sum(r.length for r in own) == len(ids) // 4 and all(r.length == 512 for r in own[1:])
        assert [zlib.crc32(ids[4 * r.start:4 * (r.start + r.length)]) for r in own] == [r.ids_crc32 for r in own]
    # The sum of lengths gives a lower bound that these documents cannot reach.
    assert len(sequences) <= plain.best_fit_decreasing([r.length for r in rows], 512)
    assert packing.pack_documents(empty, tokenizer).collect() == []


def test_token_shards_read_back(docs, texts, empty):
    tokenizer = tokenizer_json("word_bpe_49k.json")
    dictionary = token_files.train_dictionary(docs, tokenizer)
    shards = token_files.write_token_shards(docs, tokenizer, dictionary)
    rows = sorted(token_files.read_token_shards(shards, dictionary).collect())
    encoder, start = Encoder(tokenizer), 0
    for r in rows:
        assert bytes(r.ids) == encoder.ids(texts[r.doc_id] or "") + b"\1\0\0\0" and r.start == start
        start += r.n_tokens
    assert [r.doc_id for r in rows] == sorted(texts)
    assert token_files.read_token_shards(shards, dictionary, [3]).collect() == [rows[3]]
    nothing = token_files.train_dictionary(empty, tokenizer)
    assert token_files.read_token_shards(token_files.write_token_shards(empty, tokenizer, nothing), nothing).collect() == []


def test_vector_search_matches_full_scores(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=20).tolist()) for i in range(300)] + [(300 + i, [0.5] * 20) for i in range(20)]
    odd = [(400, None), (401, [None] + [1.0] * 19), (402, [float("nan")] * 20), (None, [1.0] * 20), (403, [1.0]), (5, rows[5][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = {}
    for r in vector_search.nearest(table, table.filter("vec_id % 100 = 0"), 10).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.score, r.vec_id))
    whole = {i: np.floor(np.array(v, np.float32).astype(float) * 1024) for i, v in rows}
    for q in (0, 100, 200, 300):
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:10]
        assert sorted(got[q]) == [(k + 1, -s, i) for k, (s, i) in enumerate(scores)]
    assert vector_search.nearest(table.filter("false"), table).collect() == []


def test_language_and_quality_on_held_out_documents(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    known = {r.doc_id: r.lang for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    rows = [r for r in language.document_languages(spark, base).collect() if r.held_out and known[r.doc_id]]
    assert sum(r.lang_pred == known[r.doc_id] for r in rows) > 0.93 * len(rows)
    good = {r.doc_id: r.quality for r in spark.read.parquet(f"{base}/labels.parquet").collect()}
    rows = [r for r in quality.document_quality(spark, base).collect() if r.held_out and r.doc_id in good]
    assert sum(r.predicted == good[r.doc_id] for r in rows) > 0.93 * len(rows)


def test_long_texts_keep_their_language(spark):
    rng = random.Random(3)
    words = {lang: ["".join(rng.choices(letters, k=14)) for _ in range(2000)] for lang, letters in (("aa", "abcdefgh"), ("bb", "mnopqrst"))}
    dictionaries = {lang: " ".join(own).encode() for lang, own in words.items()}
    texts = [(n, " ".join(rng.choices(words["aa"], k=n))) for n in (50, 500_000)]
    rows = language.identify_languages(spark.createDataFrame(texts, "n long, text string"), dictionaries).collect()
    assert [(r.lang_pred, r.score > 0.01) for r in rows] == [("aa", True)] * 2


def test_odd_texts_have_a_language_and_a_quality(docs, empty):
    rows = {r.doc_id: r for r in language.identify_languages(docs, {"aa": b"ab cd", "bb": b"xyz"}).collect()}
    assert all(rows[doc].lang_pred == "und" and rows[doc].rejected for doc in (302, 303, 304))
    assert {r.lang_pred for r in language.identify_languages(docs, {}).collect()} == {"und"}
    labelled = docs.selectExpr("doc_id", "int(doc_id % 2) as label")
    scores = quality.score_quality(docs, quality.fit_quality(docs, labelled)).collect()
    assert len(scores) == docs.count() and all(0 <= r.score <= 1 for r in scores)
    assert {r.score for r in quality.score_quality(docs, quality.fit_quality(docs, labelled.filter("false"))).collect()} == {0.5}


def test_pair_terms_equal_their_sum_over_all_pairs():
    model = quality.FactorisationMachine(6)
    x = np.arange(6, dtype=np.float32)[None] / 6
    pairs = sum(float(model.v[i] @ model.v[j]) * x[0, i] * x[0, j] for i in range(6) for j in range(i))
    assert np.isclose(model.score(x)[0], 1 / (1 + np.exp(-pairs)), atol=1e-5)


def test_tool_calls_follow_what_they_need(spark):
    calls = spark.createDataFrame(
        [(1, 5, "c", "f", '{"b": 1, "a": "é"}', ["b"]), (1, 3, "b", "f", '{"a": 2}', ["a", "gone"]), (1, 1, "a", "f", None, None),
         (1, 7, "d", "g", "{", []), (2, 1, "a", "f", '{"a": "x"}', ["b"]), (2, 2, "b", "f", '{"a": "x"}', ["a"]),
         (1, 9, "a", "f", "{}", []), (None, 1, "a", "f", "{}", [])],
        "conv_id long, turn long, call_id string, tool string, arguments string, needs array<string>")
    results = spark.createDataFrame([(1, 6, "c", "done"), (1, 8, "c", "again"), (1, 2, "nobody", "x")],
                                    "conv_id long, turn long, call_id string, content string")
    schema = {"type": "object", "required": ["a"], "properties": {"a": {"type": "string"}, "b": {"type": "integer"}}}
    schemas = spark.createDataFrame([("f", json.dumps(schema))], "tool string, schema string")
    rows = {(r.conv_id, r.call_id): r for r in tool_calls.link_tool_calls(calls, results, schemas).collect()}
    assert {k: (r.turn, r.step, r.status) for k, r in rows.items()} == {
        (1, "a"): (1, 0, "invalid_arguments"), (1, "b"): (3, 1, "invalid_arguments"), (1, "c"): (5, 2, "ok"),
        (1, "d"): (7, 0, "unknown_tool"), (2, "a"): (1, None, "cycle"), (2, "b"): (2, None, "cycle")}
    assert rows[1, "c"].message == '{"arguments":{"a":"é","b":1},"error":null,"id":"c","name":"f","result":"done"}'


def test_word_splitting_keeps_every_text_apart():
    from fleetlake.llm.text import BLANK_SPACES, split_words

    words = split_words(pa.array(["x", " a\tb ", None, "", "b"]), BLANK_SPACES)
    assert words.counts.tolist() == [1, 2, 0, 0, 1]
    assert [words.vocabulary[i].as_py() for i in words.codes] == ["x", "a", "b", "b"]
