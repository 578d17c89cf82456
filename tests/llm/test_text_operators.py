"""Text operators against brute force on small documents, which are all made up for these tests."""

import bisect
import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lessonlake.llm import (exact_duplicates, near_duplicates, packing, page_text, quality, repeated_passages,
                            token_counts, token_ids, toxicity, web_archive)
from lessonlake.llm.common import keep_rows, tokenizer_file
from lessonlake.operators.workspace import Workspace

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
PASSAGE = "The quick brown fox jumps over the lazy dog near the quiet river bank. " * 4


def made_up_rows() -> list[tuple[int | None, str | None]]:
    random.seed(3)
    words = [f"w{i}" for i in range(80)]
    rows = [(i, " ".join(random.choice(words) for _ in range(60))) for i in range(20)]
    base = rows[0][1].split()
    for i in range(20, 40):
        copy = list(base)
        for _ in range(random.randint(0, 4)):
            copy[random.randrange(60)] = f"x{random.randrange(99)}"
        rows.append((i, " ".join(copy)))
    return rows + [
        (50, PASSAGE + "tail one"), (51, "head two " + PASSAGE), (52, "a" * 450), (53, None), (54, ""), (55, " \t\n"),
        (56, "Same TEXT"), (57, "same text"), (57, "same text"), (57, "another text"), (None, "no id"), (58, "É é"),
        (59, "x\x1cy z's <|endoftext|>"), (60, "long " * 3000)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), "doc_id long, text string")


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def rows_of(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_quality_measures(docs):
    def expect(text):
        words = WORD.findall(text or "")
        runs = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        seen = Counter(runs)
        covered = {k + j for k, run in enumerate(runs) if seen[run] > 1 for j in range(8)}
        return len(words), sum(map(len, words)), len(covered)

    got = rows_of(quality.measures(quality.hashed(docs)), "doc_id", "n_words", "word_chars", "n_repeat_words")
    assert got == sorted(((i, *expect(t)) for i, t in made_up_rows()), key=repr)


def test_quality_rejects_noise_and_keeps_text(spark):
    random.seed(1)
    clean = [(i, " ".join(random.choice(["the", "of", "river", "bank", "fox"]) + str(random.randrange(9)) for _ in range(60)))
             for i in range(60)]
    noise = [(i + 100, " ".join(w + "%%%" for w in t.split())) for i, t in clean[:20]]
    labels = spark.createDataFrame([(i, 1) for i, _ in clean], "doc_id long, quality int")
    judged = quality.judge(spark.createDataFrame(clean + noise, "doc_id long, text string"), labels)
    assert {r["doc_id"] for r in judged.where("kept").collect()} == {i for i, _ in clean}


@pytest.mark.parametrize("max_broadcast", [quality.MAX_BROADCAST, 0])
def test_quality_tells_noise_apart_in_a_large_vocabulary(spark, monkeypatch, max_broadcast):
    """Made-up clean text with ever new words, and noise whose words recur in noise only."""
    monkeypatch.setattr(quality, "FREQUENT", 1 / 100)
    random.seed(8)
    clean = [(i, " ".join(random.choice(["the", *[f"w{random.randrange(10**6)}"] * 9]) for _ in range(300))) for i in range(2000)]
    noise = [(i + 2000, " ".join(f"n{random.randrange(3000)}%%" for _ in range(200))) for i in range(100)]
    labels = spark.createDataFrame([(i, 1) for i, _ in clean], "doc_id long, quality int")
    judged = quality.judge(spark.createDataFrame(clean + noise + clean[:1], "doc_id long, text string"), labels,
                           max_broadcast=max_broadcast)
    assert sorted(r["doc_id"] for r in judged.where("kept").collect()) == sorted(i for i, _ in clean + clean[:1])


@pytest.mark.parametrize("total", [10**5, 10**10])
def test_packed_ngram_counts_are_exact(spark, total):
    """Made-up words, a few of them common and most of them rare; all n-grams but the common ones are packed."""
    random.seed(5)
    texts = [" ".join(random.choice(["the", "of", f"w{random.randrange(3000)}"]) for _ in range(100)) for _ in range(500)]
    docs = spark.createDataFrame([(t, 1 if i % 3 else None) for i, t in enumerate(texts)], "text string, trusted int")
    counts = quality._counts(docs, total, Workspace(spark, "counts"))
    words = [(w, i % 3 > 0) for i, t in enumerate(texts) for w in zip(t.split(), [*t.split()[1:], None])]
    wanted = Counter()
    for (word, after), good in words:
        wanted.update({(word, good): 1, ((word, after), good): 1})
    grams = {gram for gram, _ in wanted}
    assert sorted((r["all"], r["good"]) for r in counts.collect()) == sorted(
        (wanted[g, True] + wanted[g, False], wanted[g, True]) for g in grams)
    assert "collect_list" in counts._jdf.queryExecution().toString()


def test_every_good_label_is_trusted(spark):
    labels = spark.range(50_000).selectExpr("id as doc_id", "int(id % 10 > 0) as quality")
    assert quality.trusted_ids(labels.union(labels)).count() == 45_000


def test_exact_duplicates(docs):
    groups = {}
    for i, text in made_up_rows():
        groups.setdefault((text or "").translate(LOWER), []).append(i)
    expected = [(i, max((x for x in ids if x is not None), default=None), len(ids), hashlib.sha256(t.encode()).hexdigest())
                for t, ids in groups.items() for i in ids]
    result = exact_duplicates.group_duplicates(docs, keep="largest")
    assert rows_of(result, "doc_id", "keep_id", "group_size", "text_sha256") == sorted(expected, key=repr)
    assert result.where("kept").count() == len(groups)
    assert keep_rows(docs, result.where("kept")).count() == len(groups)


@pytest.mark.parametrize("block", [256, 4])
def test_near_duplicates(docs, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rows = made_up_rows()
    sets = []
    for _, text in rows:
        words = WORD.findall((text or "").translate(LOWER))
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    component = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                old, new = component[i], component[j]
                component = [new if c == old else c for c in component]
    smallest = {c: min((rows[i][0] for i in range(len(rows)) if component[i] == c and rows[i][0] is not None), default=None)
                for c in component}
    expected = sorted(((rows[i][0], len(sets[i]), smallest[component[i]]) for i in range(len(rows))), key=repr)
    assert rows_of(near_duplicates.group_near_duplicates(docs), "doc_id", "n_shingles", "component_id") == expected


@pytest.mark.parametrize("many", [2000, 1])
def test_repeated_passages(docs, monkeypatch, many):
    monkeypatch.setattr(repeated_passages, "MANY", many)
    data = [(i, (t or "").encode()) for i, t in made_up_rows()]
    seen = Counter(b[k:k + 200] for _, b in data for k in range(len(b) - 199))
    expected = []
    for i, b in data:
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - 199):
            if seen[b[k:k + 200]] > 1:
                gone[k:k + 200] = True
        kept = bytes(np.frombuffer(b, np.uint8)[~gone])
        expected.append((i, len(b), int(gone.sum()), hashlib.sha256(kept).hexdigest()))
    result = repeated_passages.remove_repeats(docs)
    assert rows_of(result, "doc_id", "n_bytes", "n_removed", "kept_sha256") == sorted(expected, key=repr)


def test_common_passage_is_compared_once_per_chunk():
    """A passage that very many phrases have must not send each of its copies to the same task."""
    random.seed(4)
    common = random.randbytes(300)
    phrases = [random.randbytes(29) + bytes([i]) + common for i in range(200)]
    batch = pa.RecordBatch.from_arrays([pa.array([7] * 200), pa.array(range(200)), pa.array(phrases, pa.binary())],
                                       ["trigger", "phrase", "content"])
    rows = pa.Table.from_batches(repeated_passages._slice_strings(3)([batch])).to_pylist()
    strings = [s for r in rows if r["slice"] is not None for s in r["string"]]
    assert len(strings) == len({p[k:k + 200] for p in phrases for k in range(131)})
    known, = [r for r in rows if r["slice"] is None]
    assert sorted(zip(known["phrase"], known["first"], known["end"])) == [(i, 30, 131) for i in range(200)]


def test_packing(docs):
    from tokenizers import Tokenizer
    path = tokenizer_file("word_bpe_49k.json")
    tokenizer, expected = Tokenizer.from_file(path), []
    for i, text in made_up_rows():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        expected += [(i, k // 2048, k, len(ids[k:k + 2048]), zlib.crc32(ids[k:k + 2048].tobytes()))
                     for k in range(0, len(ids), 2048)]
    result = packing.pack(docs, path)
    assert rows_of(result, "doc_id", "piece", "start", "length", "ids_crc32") == sorted(expected, key=repr)
    filled = Counter()
    for sequence, length in rows_of(result, "sequence_id", "length"):
        filled[sequence] += length
    ends = {}
    for r in result.orderBy("sequence_id", "offset").collect():
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 2048 and ends == dict(filled)


def test_packing_plan_is_close_to_full():
    random.seed(2)
    histogram = Counter(random.randint(1, 2048) for _ in range(20_000))
    plan = packing.plan_packing(dict(histogram))
    placed = Counter()
    for length, _, count, _, _ in plan:
        placed[length] += count
    assert placed == histogram
    sequences = max(first + count for _, _, count, first, _ in plan)
    gaps = []  # best fit, one piece at a time, longest first
    for length in sorted(histogram.elements(), reverse=True):
        at = bisect.bisect_left(gaps, length)
        bisect.insort(gaps, (gaps.pop(at) if at < len(gaps) else 2048) - length)
    assert sequences <= 1.01 * len(gaps)


def test_byte_bpe_round_trip(docs):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        coder = token_ids.encoding(file.read())
    text = "some words  and\n gaps it's " * 50
    assert np.concatenate([coder.encode_ordinary(p) for p in token_ids.parts(text, 40)]).tolist() == coder.encode_ordinary(text)
    expected = [(i, len(coder.encode_ordinary(t or "")), hashlib.sha256((t or "").encode()).hexdigest()) for i, t in made_up_rows()]
    assert rows_of(token_ids.encode_texts(docs, path), "doc_id", "n_tokens", "decoded_sha256") == sorted(expected, key=repr)


def test_token_counts_reuse_the_cache(docs, tmp_path, monkeypatch):
    path, cache = tokenizer_file("word_bpe_49k.json"), str(tmp_path / "cache")
    first = rows_of(token_counts.count_tokens(docs, path, cache), "doc_id", "n_bytes", "n_tokens")
    stored = docs.sparkSession.read.parquet(cache).count()
    assert stored == len({t or "" for _, t in made_up_rows()})
    assert rows_of(token_counts.count_tokens(docs, path, cache), "doc_id", "n_bytes", "n_tokens") == first
    assert docs.sparkSession.read.parquet(cache).count() == stored


def test_page_text():
    page = ("<html><head><title>T</title></head><body><nav><ul><li>Home</li></ul></nav><div class='ad'>Buy this now</div>"
            "<article><h1>Head &amp; line</h1><p>One  <b>bold</b>\n word<br>more</p><p>End.</p></article>"
            "<div id='comments'><p>First!</p></div><footer>c</footer></body></html>")
    assert page_text.main_text(page) == "Head & line\n\nOne bold word more\n\nEnd."
    plain = "<body><div>Menu</div><p>" + "long text here. " * 20 + "</p><p>" + "more text here. " * 20 + "</p><div>x</div></body>"
    assert page_text.main_text(plain).startswith("long text") and "Menu" not in page_text.main_text(plain)
    assert page_text.main_text("") == ""


def test_page_text_without_article_tags_is_whole():
    long = [f"Paragraph {i} of this article goes on for quite a few words, as they do." for i in range(8)]
    items, cells = [f"List item no {i}" for i in range(8)], [f"cell {i}" for i in range(12)]
    body = ("<h1>Title</h1><p>By me</p>" + "".join(f"<p>{t}</p>" for t in long[:5]) + "<ul>" + "".join(f"<li>{t}" for t in items)
            + "</ul><table><tr>" + "".join(f"<td>{t}</td>" for t in cells) + "</tr></table>" + "".join(f"<p>{t}</p>" for t in long[5:])
            + "<p>The end.</p><ul><li>One</li><li>Two</li></ul>")
    expected = "\n\n".join(["Title", "By me", *long[:5], *items, *cells, *long[5:], "The end.", "One", "Two"])
    menu = "<ul>" + "".join(f"<li><a href='/{i}'>A page with a rather long name {i}</a></li>" for i in range(9)) + "</ul>"
    assert page_text.main_text(f"<body>{menu}<div>{body}</div><div>Imprint</div>{menu}</body>") == expected
    assert page_text.main_text(f"<body>{menu}{body}<div>Imprint</div></body>") == expected
    assert page_text.main_text("<body><p>Short note.</p></body>") == "Short note."


@pytest.mark.parametrize("page", [
    "<div id='page' class='no-sidebar'><article>{}</article></div>", "<article class='post comments-open'>{}</article>",
    "<div class='sidebar'><article>{}</article></div>", "<div class='header'>{}</div>", "<form>{}</form>",
    "<div><div class='entry-header'></div>{}</div><div id='comments'><p>" + "A comment. " * 30 + "</p></div>",
    "<main>{}<div class='ad'>Buy</div></main><div id='comments'><article>A comment.</article></div>"])
def test_page_text_keeps_articles_whatever_their_names(page):
    text = "Some words of the article. " * 9
    article = f"<div class='entry-header'><h1>Title</h1></div><p>{text}</p><h2 id='related' class='related-work'>Related work</h2><p>{text}</p>"
    assert page_text.main_text(f"<body>{page.format(article)}</body>") == "\n\n".join(["Title", text.strip(), "Related work", text.strip()])


def test_web_archive(spark):
    body = "<p>" + "payload é " * 20 + "</p>"
    pages = [(3, "http://b.example/x", body), (1, "http://www.a.example/y?q=1", body), (2, None, "short"), (4, "http://a.example/y", "short"),
             (5, "http://a.example/", None), (6, "http://c.example/\r\nz", "line\r\n\r\nWARC/1.1\r\n\r\nend" + " " * 100)]
    result = web_archive.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string"))
    got = {r["page_id"]: (r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in result.collect()}
    for i, _, html in pages:
        data = (html or "").encode()
        assert got[i] == (len(data), hashlib.sha256(data).hexdigest(), *(("revisit", 1) if i == 3 else ("response", None)))
    entries = [(r["url_key"], r["captured"]) for r in result.collect()]
    assert entries == sorted(entries)


def test_loser_tree():
    random.seed(4)
    runs = [sorted((random.randrange(50),) for _ in range(random.randrange(9))) for _ in range(7)]
    assert list(web_archive.LoserTree([iter(r) for r in runs], lambda e: e)) == sorted(x for r in runs for x in r)
    assert list(web_archive.LoserTree([], lambda e: e)) == []


def test_toxicity_on_held_out_rows(spark):
    random.seed(6)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "te") for b in ("ran", "sel", "tor", "vin")]
    rows = []
    for i in range(400):
        text = [random.choice(words) for _ in range(40)]
        if i % 4 == 0:
            text[5:7] = ["you", random.choice(["grumbold", "snarkish"])]
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.ToxicityModel(frame.where("doc_id < 300"))
    scores = {r["doc_id"]: r["score"] for r in model.score(frame.where("doc_id >= 300")).collect()}
    assert all((score >= toxicity.THRESHOLD) == (i % 4 == 0) for i, score in scores.items())


def test_empty_tables(empty, spark):
    assert exact_duplicates.group_duplicates(empty).count() == 0
    assert near_duplicates.group_near_duplicates(empty).count() == 0
    assert repeated_passages.remove_repeats(empty).count() == 0
    assert packing.pack(empty, tokenizer_file("word_bpe_49k.json")).count() == 0
    assert token_counts.count_tokens(empty, tokenizer_file("word_bpe_49k.json")).count() == 0
    assert quality.judge(empty, spark.createDataFrame([], "doc_id long, quality int")).count() == 0
    assert web_archive.archive_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    labelled = spark.createDataFrame([], "doc_id long, text string, toxic int")
    assert toxicity.ToxicityModel(labelled).score(empty).count() == 0


def test_shared_shingles_are_one_number_each(spark):
    heads = spark.createDataFrame([(1, [5, 6, 7, 90]), (2, [6, 7, 90]), (3, [7, 8]), (3, [7, 8])], "node long, head array<long>")
    shared = {r["node"]: sorted(r["shared"]) for r in near_duplicates._shared_shingles(heads, 80).collect()}
    bits = near_duplicates.PLACE_BITS
    two, four, late = (2 << bits) + 6, (4 << bits) + 7, (near_duplicates.LATE << bits) + 90
    assert shared == {1: [two, four, late], 2: [two, four, late], 3: [four]}


def test_rows_without_a_mark_stay_out_of_a_join(spark):
    rows = spark.range(10_000).withColumnRenamed("id", "node")
    left = near_duplicates._marked(rows, "node", spark.range(0, 10_000, 10).withColumnRenamed("id", "chosen"))
    found = {r["node"] for r in left.collect()}
    assert found >= set(range(0, 10_000, 10)) and len(found) < 1_100
