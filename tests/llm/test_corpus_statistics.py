"""Jobs that count words, phrases and lines over all texts, against plain versions.

All texts are made up for the tests.
"""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from fleetlake.llm import collocations, quality_rules, spelling
from tests.llm.plain import LOWER

RNG = random.Random(9)
WORDS = ["".join(RNG.choices("abcé", k=RNG.randint(1, 6))) for _ in range(60)]


def prose(n: int) -> str:
    return "".join(RNG.choice(WORDS) + RNG.choice([" ", " ", "  ", "\t", ", ", ".\n", "\r\n", " "]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Ids, texts, languages and hosts with odd ones among them, and columns named like results."""
    made = [(i, prose(RNG.randint(0, 160)), RNG.choice(["en", "de", None]), RNG.choice(["h", "i", None])) for i in range(150)]
    odd = [(500, None, "en", "h"), (501, "", "en", "h"), (502, " \n ", None, None), (503, "One Two THREE " * 40, "en", "h"),
           (503, "One Two THREE " * 40, "en", "h"), (None, "a " * 30 + "\n\n# 5 $", "de", "i"), (504, "x" * 5000, "de", "i")]
    return made + odd


@pytest.fixture(scope="module")
def docs(spark, rows):
    schema = "doc_id long, text string, lang string, source string, n int, word string, kept string, n_words string"
    return spark.createDataFrame([(*row, 1, "w", "k", "n") for row in rows], schema).repartition(3)


def lowered(text: str | None) -> str:
    return (text or "").encode().translate(LOWER).decode()


def plain_collocations(rows, min_count: int, best: int) -> list[tuple]:
    found, total = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", lowered(text)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                found[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, counts in found.items():
        own = {phrase: a for phrase, a in counts.items() if len(phrase) > 1 and a >= min_count}
        inside = {part for phrase, a in own.items() if len(phrase) == 3 for part in (phrase[:2], phrase[1:]) if 2 * a >= own[part]}
        scored = []
        for phrase, a in own.items():
            if phrase not in inside:
                cuts = [(10 ** 6 * a * a // (counts[phrase[:k]] * counts[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(phrase).encode(), counts[phrase[:k]], counts[phrase[k:]]))
        out += [(lang, rank, text.decode(), -a, left, right, total[lang], -score)
                for rank, (score, a, text, left, right) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out)


@pytest.mark.parametrize("bits", [64, 5])
def test_collocations_match_plain_counts_also_when_fingerprints_collide(docs, rows, bits):
    got = collocations.collocations(docs, min_count=4, best=70, fingerprint_bits=bits).collect()
    assert sorted(map(tuple, got)) == plain_collocations(rows, 4, 70)


def test_no_texts_have_no_collocations(docs):
    assert collocations.collocations(docs.filter("false")).collect() == []
    assert collocations.collocations(docs.filter("text is null")).collect() == []


def test_scores_of_very_frequent_phrases_are_exact(spark):
    many = 4_000_000_007
    phrases = spark.createDataFrame([("en", 1, "a", many), ("en", 1, "b", many - 1), ("en", 2, "a b", many - 2)],
                                    "lang string, words int, phrase string, n long")
    row = collocations.weakest_cuts(phrases).first()
    assert row.score == 10 ** 6 * (many - 2) ** 2 // (many * (many - 1))


def plain_variants(rows, min_length: int, min_count: int) -> dict[str, tuple]:
    counts = Counter(word for _, text, _, _ in rows for word in re.findall("[A-Za-zÀ-ÿ]+", lowered(text)))
    words = {word: n for word, n in counts.items() if len(word) >= min_length and n >= min_count}

    def near(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    forms, out = {}, {}
    around = {word: [other for other in words if near(word, other)] for word in words}
    for word, own in around.items():
        best = min(own, key=lambda other: (-words[other], other), default=None)
        forms[word] = best if best and words[best] >= 2 * words[word] else None
    for word in words:
        root = word
        while forms[root]:
            root = forms[root]
        out[word] = (forms[word], root, words[word], len(around[word]), words.get(forms[word]))
    return out


@pytest.mark.parametrize("min_length", [1, 3])
def test_spelling_variants_match_comparison_of_all_words(docs, rows, min_length):
    got = spelling.spelling_variants(docs, min_length=min_length).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got} == plain_variants(rows, min_length, 3)
    assert len(got) == len({r.word for r in got})


def test_no_texts_have_no_words(docs):
    assert spelling.spelling_variants(docs.filter("false")).collect() == []


def plain_statistics(text: str | None) -> tuple[int, ...]:
    words = re.findall("[^ \t-\r]+", text or "")
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search("[^ \t-\r]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again))


def test_text_statistics_match_plain_counts(docs, rows):
    got = quality_rules.apply_quality_rules(docs).collect()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    values = lambda found: sorted((doc if doc is not None else -1, *own) for doc, own in found)
    assert values((r.doc_id, tuple(r[name] for name in names)) for r in got) == values(
        (doc, plain_statistics(text)) for doc, text, _, _ in rows)
    assert all(r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) and not (r.base_failed and r.kept) for r in got)
    assert quality_rules.apply_quality_rules(docs.filter("false")).collect() == []


def test_lines_that_a_host_repeats_are_removed(spark):
    own = lambda i: f"text {chr(97 + i)} " * 3
    pages = [(i, "h", f"Menu {i}\n{own(i)}\n\n all rights \nx") for i in range(3)]
    pages += [(3, "other", "menu 9\nall rights"), (4, "h", "MENU 7\nall rights"), (5, None, None), (6, "h", "")]
    docs = spark.createDataFrame(pages, "doc_id long, source string, text string")
    common = quality_rules.common_lines(docs, max_documents=3)
    found = {r.doc_id: (r.text, r.n_lines_removed) for r in quality_rules.without_common_lines(docs, common).collect()}
    assert found == {0: (f"{own(0)}\n\nx", 2), 1: (f"{own(1)}\n\nx", 2), 2: (f"{own(2)}\n\nx", 2),
                     3: ("menu 9\nall rights", 0), 4: ("", 2), 5: (None, 0), 6: ("", 0)}


def test_documents_made_of_common_lines_are_rejected(spark):
    notice = " ".join(f"n{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))
    fresh = lambda i: " ".join(f"{chr(97 + i)}{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(90))
    pages = [(i, "h", notice) for i in range(4)] + [(10 + i, "h", f"{fresh(i)}\n{notice}") for i in range(2)]
    docs = spark.createDataFrame(pages, "doc_id long, source string, text string")
    kept = {r.doc_id for r in quality_rules.apply_quality_rules(docs, max_documents=3).collect() if r.kept}
    assert kept == {10, 11}


def test_phrases_of_large_batches_are_counted_in_small_parts():
    texts = pa.array(["two words " * 100_000] * 6)
    batch = pa.RecordBatch.from_arrays([texts, pa.array(["en"] * 6), pa.array(range(6))], ["text", "lang", "text_key"])
    parts = list(collocations._count((0,), None, 64)(iter([batch])))
    assert len(parts) == 3 and sum(sum(part["n"].to_pylist()) for part in parts) == 1_200_000
