"""Corpus operators against brute-force versions of their rules, on small made-up rows."""

import os
import random
import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cellscope.llm import (
    fingerprints,
    jaccard_join,
    language,
    line_dedup,
    mixing,
    neighbours,
    packing,
    personal_data,
    repeats,
    url_filter,
)

SCHEMA = "doc_id long, text string, lang string, source string, size string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with copies, near copies, NULLs, repeated rows and one long text."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) for _ in range(400)]

    def text(n):
        return "\n".join(" ".join(rng.choice(words) for _ in range(12)) for _ in range(n))

    texts = [text(rng.randint(1, 14)) for _ in range(30)]
    near = [t.replace(" ", " X ", 1) for t in texts[:6]]
    texts += texts[:5] + near + [None, "", " \n ", "one", "é ß 123", text(900), texts[7] + "\n" + texts[8]]
    made = [(i, t, ("en", "fr", None)[i % 3], ("b", "a", None, "c")[i % 4], "x") for i, t in enumerate(texts)]
    return made + [made[3], (None, "a row without an id", "en", "a", None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def shingles(text):
    words = WORD.findall((text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_mix_meets_its_targets(docs, rows):
    got = mixing.mix_sources(docs).collect()
    assert len(got) == len(rows)
    for source in ("a", "b", "c", None):
        own = [r for r in got if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
    assert all(0 <= r.taken <= 2 * r.size for r in got)
    total = sum(r.size for r in got)
    assert sum({r.source: r.target for r in got}.values()) == pytest.approx(1.5 * total)
    assert sorted(got, key=str) == sorted(mixing.mix_sources(docs.repartition(5)).collect(), key=str)


def test_near_duplicate_groups_match_all_pairs(docs, rows):
    sets = [shingles(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min((r[0] for r, h in zip(rows, group, strict=True) if h == g and r[0] is not None), default=None) for g in group}
    want = sorted(((r[0], len(s), smallest[g]) for r, s, g in zip(rows, sets, group, strict=True)), key=str)
    assert sorted(map(tuple, jaccard_join.near_duplicate_groups(docs).collect()), key=str) == want


def test_repeats_match_every_window(docs, rows):
    data = [(r[1] or "").encode() for r in rows]
    counts = {}
    for b in data:
        for i in range(len(b) - repeats.LENGTH + 1):
            counts[b[i:i + repeats.LENGTH]] = counts.get(b[i:i + repeats.LENGTH], 0) + 1
    want = []
    for row, b in zip(rows, data, strict=True):
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - repeats.LENGTH + 1):
            if counts[b[i:i + repeats.LENGTH]] > 1:
                gone[i:i + repeats.LENGTH] = True
        kept = np.frombuffer(b, np.uint8)[~gone].tobytes()
        want.append((row[0], len(b), int(gone.sum()), sha256(kept).hexdigest()))
    got = repeats.remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "kept_sha256").collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_lines_go_once_they_occurred(spark):
    line = "a line that is long enough to count"
    docs = spark.createDataFrame([(1, line + "\nfirst"), (2, line + "!\nsecond"), (3, line), (4, None), (5, "")], "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs).collect()}
    assert got == {1: line + "\nfirst", 2: "second", 4: None, 5: ""}


def test_short_lines_go_if_equal(spark):
    docs = spark.createDataFrame([(1, "short\n\none"), (2, "short\n\nshorn"), (3, "\n"), (4, "one")], "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs).collect()}
    assert got == {1: "short\n\none", 2: "\nshorn", 3: "\n"}


def test_every_single_edit_is_found(spark):
    line = "0123456789abcdefghijklmnop"
    edited = [line[:i] + line[i + 1:] for i in range(len(line))] + [line[:i] + "#" + line[i:] for i in range(len(line) + 1)]
    edited += [line[:i] + "#" + line[i + 1:] for i in range(len(line))]
    assert missed_pairs([(line, e) for e in edited], 1) == missed_pairs([(line, e) for e in edited], None) == 0


def missed_pairs(pairs, edits):
    """How many pairs of lines don't meet under any key."""
    found = [set() for _ in range(2 * len(pairs))]
    for rows, keys in line_dedup.line_keys(pa.array([line for pair in pairs for line in pair]), edits):
        for row, key in zip(rows.tolist(), keys.tolist(), strict=True):
            found[row].add(key)
    return sum(one.isdisjoint(two) for one, two in zip(found[::2], found[1::2], strict=True))


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_lines_near_a_line_that_stays_go(spark):
    """Made-up documents, with chains of edited lines, against a comparison of each line with all that stay."""
    rng = random.Random(9)
    lines = ["".join(rng.choices("abcdefé ghij", k=rng.randint(15, 130))) for _ in range(25)]
    for line in lines[:12] * 4:
        for _ in range(rng.randint(1, 5)):
            i = rng.randrange(len(line))
            line = line[:i] + rng.choice(["", "#", "##"]) + line[i + 1:]
        lines.append(line)
    a = "the committee met on monday to discuss the new budget for schools and roads in the northern district"
    lines += [a, a.replace("mond", "1234"), a.replace("mond", "1234").replace("road", "5678")]
    docs = [(i, "\n".join(lines[at] for at in rng.sample(range(len(lines)), 5))) for i in range(30)] + [(30, "\n".join(lines[-3:]))]
    stay, want = [], {}
    for doc_id, text in docs:
        kept = []
        for line in text.split("\n"):
            near = (max(0, int(min(len(line), len(s)) ** 0.5 / 2)) if min(len(line), len(s)) >= 20 else 0 for s in stay)
            if any(s == line or abs(len(s) - len(line)) <= most and edit_distance(s, line) <= most for s, most in zip(stay, near, strict=True)):
                continue
            stay.append(line)
            kept.append(line)
        if kept:
            want[doc_id] = "\n".join(kept)
    got = line_dedup.without_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string").repartition(4))
    assert {r.doc_id: r.text for r in got.collect()} == want


def test_longer_lines_may_have_more_edits(spark):
    rng, pairs = random.Random(6), []
    for _ in range(3000):
        line = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=rng.randint(30, 400)))
        other = line
        for _ in range(int((len(line) - 12) ** 0.5 / 2)):
            i = rng.randrange(len(other))
            other = other[:i] + rng.choice(["", "#", "##"]) + other[i + 1:]
        pairs.append((line, other))
    assert missed_pairs(pairs, None) == 0
    line = "the committee met on monday to discuss the new budget for schools and roads in the northern district"
    docs = spark.createDataFrame([(1, line), (2, line.replace("monday", "friday")), (3, line.upper())], "doc_id long, text string")
    assert {r.doc_id for r in line_dedup.without_repeated_lines(docs).collect()} == {1, 3}
    assert {r.doc_id for r in line_dedup.without_repeated_lines(docs, edits=1).collect()} == {1, 2, 3}


def test_personal_data_keeps_fixed_kinds(spark):
    # Made-up personal data.
    text = "mail a.b@c.example, from 10.0.0.1 or 10.0.0.999, card 4111 1111 1111 1111, call +1 (202) 555-0100"
    got = personal_data.find_personal_data(spark.createDataFrame([(1, text), (2, None), (2, None)], "doc_id long, text string")).collect()
    assert sorted(r.doc_id for r in got) == [1, 2, 2]
    spans = [(s.kind, text[s.start:s.end]) for r in got for s in r.spans or [] if s.kind != "other"]
    assert spans == [("email", "a.b@c.example"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (202) 555-0100")]


def test_secrets_beside_fixed_kinds_are_found(spark):
    # Made-up addresses and secrets.
    texts = [f"http://10.0.0.{i}/login?user=a&token={sha256(str(i).encode()).hexdigest()[:16]}" for i in range(60)]
    got = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in got:
        text = texts[r.doc_id]
        assert [(s.kind, text[s.start:s.end]) for s in r.spans if s.kind in ("ip", "other")] == [
            ("ip", f"10.0.0.{r.doc_id}"), ("other", text[text.index("token="):])]


def test_languages_are_told_apart(spark):
    rng = random.Random(2)
    made = {"aa": ["lorka", "mirel", "tosan", "velu"], "bb": ["xyqu", "wozzi", "jukk", "qaxx"]}
    data = [(i, " ".join(rng.choices(made[lang], k=20)), lang) for i, lang in enumerate(["aa", "bb"] * 40)]
    docs = spark.createDataFrame([*data, (900, None, "aa"), (901, "12 !", "bb"), (902, "", None)], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language.identify_languages(docs).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in data)
    assert {got[i].lang_pred for i in (900, 901, 902)} == {"und"}
    assert all(0 <= r.score <= 1 for r in got.values())


def test_packing_round_trip(docs, rows, tokenizer):
    plain, ids = Tokenizer.from_file(tokenizer), {}
    pieces = packing.pack_documents(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), tokenizer, with_ids=True).collect()
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.piece)):
        ids.setdefault(p.doc_id, []).extend(np.frombuffer(p.ids, "<u4").tolist())
    assert ids == {r[0]: plain.encode(r[1] or "", add_special_tokens=False).ids + [2] for r in rows if r[0] is not None}
    places = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == places.get(p.sequence_id, 0)
        places[p.sequence_id] = p.offset + p.length
    assert max(places.values()) <= 1024


def test_url_rules_and_reputation(spark):
    urls = [None, "no scheme", "http://A.org/x", "https://example.org/es/1", "http://m.example.org/en/12?q", "http://x.com/fr/", "http://x.com/de/1#a", "http://x.com"]
    got = {r.page_id: r for r in url_filter.filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()}
    assert [got[i].rule for i in range(8)] == [None, None, "org/", "example.org/es/", "example.org/en/1", "com/fr/", "com/de/", None]
    assert [got[i].host for i in (0, 1, 2, 4)] == ["", "", "a.org", "m.example.org"]
    known = spark.createDataFrame([("bad.net", 1)] * 40 + [("good.net", 0)] * 40 + [("new.net", None)], "host string, bad long")
    rate = {r.host: r.rate for r in url_filter.host_reputation(known).collect()}
    assert rate["bad.net"] > rate["new.net"] > rate["good.net"]


def test_fingerprints_estimate_likeness(docs, rows):
    rows = sorted((r for r in rows if r[0] is not None), key=lambda r: r[0])
    got = fingerprints.fingerprint_documents(docs.where("doc_id is not null")).collect()
    prints, texts = {}, dict((r[0], r[1] or "") for r in rows)
    for r in got:
        assert r.n_chars == len(texts[r.doc_id])
        assert prints.setdefault(texts[r.doc_id], r.fingerprint) == r.fingerprint
    nexts = {a[0]: b[1] or "" for a, b in zip(rows, rows[1:] + rows[:1], strict=True) if a[0] != b[0]}
    for r in got:
        a, b = shingles(texts[r.doc_id]), shingles(nexts[r.doc_id])
        if r.doc_id != 3:
            assert r.near_next == pytest.approx(len(a & b) / len(a | b) if a | b else 1, abs=0.25)


def test_neighbours_find_what_all_pairs_find(spark):
    x = np.random.default_rng(3).normal(size=(600, 8)).round(3)
    x[100:160] = x[0]
    data = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8)]
    got = neighbours.nearest_neighbours(spark.createDataFrame(data, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0).collect()
    found = {(r.query_id, r.vec_id) for r in got}
    want = {(q, i) for q in range(0, 600, 20) for i in [i for i in np.lexsort((np.arange(600), -(x * x[q]).sum(axis=1))) if i != q][:20]}
    assert len(got) == len(want)
    assert len(found & want) >= 0.9 * len(want)


def test_neighbours_are_found_among_many_lists(spark):
    x = np.random.default_rng(4).normal(size=(4000, 32))
    x /= np.sqrt((x ** 2).sum(axis=1))[:, None]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(df, F.col("vec_id") % 20 == 0, list_size=8).collect()
    found = {(r.query_id, r.vec_id) for r in got}
    want = {(q, i) for q in range(0, 4000, 20) for i in np.argsort(-(x @ x[q]))[1:21].tolist()}
    assert len(got) == len(want)
    assert len(found & want) >= 0.9 * len(want)


@pytest.mark.parametrize("apply", [
    mixing.mix_sources, mixing.mixed_documents, jaccard_join.near_duplicate_groups, repeats.remove_repeats,
    line_dedup.without_repeated_lines, personal_data.find_personal_data, language.identify_languages,
    language.with_known_language, fingerprints.fingerprint_documents])
def test_empty_tables_give_empty_results(spark, apply):
    assert apply(spark.createDataFrame([], SCHEMA)).count() == 0


def test_other_empty_tables(spark, tokenizer):
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA), tokenizer).count() == 0
    assert url_filter.filter_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest_neighbours(empty, F.col("vec_id") % 20 == 0).count() == 0


def test_words_of_many_texts_are_encoded_together(tokenizer):
    words, calls = packing.WordTokenizer(tokenizer), []

    class Counted:
        def encode_to_numpy(self, text, merges=words.merges):
            calls.append(text)
            return merges.encode_to_numpy(text)

    words.merges = Counted()
    texts = [f"word{i} und so{i}\tweiter\n{i}é 　x" for i in range(300)] + ["", " ", "\n", "a  b \n", "<|endoftext|> x"]
    plain = Tokenizer.from_file(tokenizer)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in words(texts)] == [plain.encode(t, add_special_tokens=False).ids for t in texts]
    assert len([text for text in calls if "word" in text]) == 1
