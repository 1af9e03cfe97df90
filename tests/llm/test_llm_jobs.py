"""The data-preparation jobs against plain Python versions, on small made-up texts with odd rows among them."""

import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tripflow.llm import boosting, html_text, mixing, near_duplicates, packing, quality_model, quality_rules, repeated_text, sharding, tool_calls, vector_index

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, size string"


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: copies, near copies, a shared passage, repeated lines, odd signs, and null or empty texts."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß日", k=rng.randint(1, 7))) for _ in range(400)]
    found = [" ".join(rng.choices(words, k=rng.randint(1, 300))) for _ in range(60)]
    base, passage = rng.choices(words, k=200), " ".join(rng.choices(words, k=40))
    for _ in range(40):
        near = list(base)
        for _ in range(rng.randint(0, 6)):
            near[rng.randrange(len(near))] = rng.choice(words)
        found.append(" ".join(near).upper() if rng.random() < 0.2 else " ".join(near))
    found += [f"{' '.join(rng.choices(words, k=60))} {passage} {' '.join(rng.choices(words, k=60))}" for _ in range(20)]
    found += [found[3], found[3], "\n".join(["one line", "one line", "", " "] * 9), "a" * 400, "x" * 49, "# $ % <b> it's 12", None, "", "   \n", "word"]
    found += ["the token <|endoftext|> ends a text", "<|endoftext|><|endoftext|>'s  <|endoftext|>\n", "no <|endof", "text|> here"]
    return dict(enumerate(found))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with a source that may be null and a column whose name the jobs also use."""
    rows = [(k, text, None if k % 7 == 0 else f"s{k % 3}", "kept") for k, text in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_packing_places_every_token_once(docs, empty, texts):
    path, capacity = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 64
    tokenizer = Tokenizer.from_file(path)
    rows = packing.packed_documents(docs, path, capacity).collect()
    pieces = {(r.doc_id, r.piece): r for r in rows}
    assert len(pieces) == len(rows)
    for k, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        own, at = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.piece), 0
        assert len(own) == -(-len(ids) // capacity)
        for r in own:
            assert r.start == at and (r.piece == 0 or r.length == capacity)
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at : at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    assert len(sequences) <= -(-sum(r.length for r in rows) // capacity) + 1
    assert packing.packed_documents(empty, path).count() == 0


def test_packing_stores_token_ids_once(docs, monkeypatch):
    """Ids are the bulk of the data, so a second copy would double the disk that packing takes."""
    tables = []
    monkeypatch.setattr(packing, "stored", lambda df, store=packing.stored: tables.append(df.columns) or store(df))
    placed = packing.packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 64, keep_ids=True)
    assert placed.where("size(ids) <> length").isEmpty() and sum("ids" in columns for columns in tables) == 1


def test_plans_use_all_pieces():
    rng = np.random.default_rng(3)
    for top, many in ((5, 1000), (100, 3), (60, 50)):
        counts = np.concatenate([[0], rng.integers(0, many, top), np.zeros(100 - top, int)])
        used = np.zeros_like(counts)
        for copies, parts in packing.plan_patterns(counts):
            assert sum(length * n for length, n in parts) <= 100
            for length, n in parts:
                used[length] += copies * n
        assert (used == counts).all()


def test_near_duplicates_equal_brute_force(docs, empty, texts):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = {}
    for k, text in texts.items():
        words = WORD.findall((text or "").translate(lower))
        sets[k] = {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())
    smallest = {k: k for k in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if smallest[a] != smallest[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert found == {k: (len(sets[k]), smallest[k]) for k in sets}
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_one_row_of_each_group_stays(spark):
    """Made-up documents with repeated and missing ids."""
    a, b, c, d = (" ".join(f"{name}{k}" for k in range(30)) for name in "abcd")
    rows = [(5, a), (5, a), (5, a), (None, a), (7, f"{a} more"), (8, b), (8, c), (3, c), (None, d), (None, d), (9, ""), (9, ""), (10, None), (None, None), (None, " ")]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    kept = [tuple(r) for r in corpus_pipeline.one_of_each_group(spark, table, "").collect()]
    assert sorted((k or 0, (text or "").strip()) for k, text in kept) == sorted([(5, a), (8, b), (3, c), (0, d), (9, ""), (10, ""), (0, "")])


@pytest.mark.parametrize("wide", [4000, 3])
def test_repeats_equal_brute_force(docs, texts, monkeypatch, wide):
    monkeypatch.setattr(repeated_text, "WIDE", wide)
    seen, expected = set(), {}
    for k, text in texts.items():
        data = (text or "").encode()
        gone, own = bytearray(len(data)), [data[i : i + 50] for i in range(len(data) - 49)]
        for i, part in enumerate(own):
            if part in seen:
                gone[i : i + 50] = b"\1" * 50
        seen.update(own)
        kept = bytes(c for c, g in zip(data, gone, strict=True) if not g)
        expected[k] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest())
    found = repeated_text.removal_digest(repeated_text.without_repeats(docs)).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == expected


def test_runs_hold_whole_groups(monkeypatch):
    monkeypatch.setattr(repeated_text, "RUN", 4)
    anchors = [-3, -3, 0, 1, 1, 1, 1, 1, 1, 2, 5, 5]
    batches = [pa.RecordBatch.from_pydict({"anchor": anchors[i : i + 3]}) for i in range(0, 12, 3)]
    runs = [run.column("anchor").to_pylist() for run in repeated_text._whole_groups(batches)]
    assert sum(runs, []) == anchors and len(runs) > 2
    assert all(a[-1] < b[0] for a, b in itertools.pairwise(runs))
    assert list(repeated_text._whole_groups([])) == []


def test_pipeline_delivers_the_tokens_of_cleaned_texts(spark, tmp_path):
    """Made-up good texts of words, and bad ones of signs; two copies, and one passage that a later text repeats."""
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(900)]
    good = {k: " ".join(rng.choices(words, k=rng.randint(60, 90))) for k in range(0, 80, 2)}
    passage = " ".join(rng.choices(words, k=30))
    good[4], good[8], good[10] = good[2], f"{good[8]}\n{passage}", f"{passage}\n{good[10]}"
    rows = [(k, text, "en", f"source {k % 3}", len(text)) for k, text in good.items()]
    rows += [(k, "#$ %% <| " * rng.randint(20, 60), "en", "source 1", 500) for k in range(1, 80, 2)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, 1 - k % 2) for k in range(80)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    decode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).decode
    texts, filled = {}, {}
    for r in pieces:
        assert len(r.ids) == r.length
        texts[r.doc_id] = decode(r.ids[:-1])  # each fits one sequence; the last id closes it
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert texts and all(k % 2 == 0 for k in texts) and 4 not in texts
    cleaned = good | {10: good[10][len(passage) :]}
    assert texts == {k: cleaned[k] for k in texts}
    for places in filled.values():
        places.sort()
        assert [a for a, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 2048


def test_rules_count_whole_texts(docs, empty, texts):
    rows = {r.doc_id: r for r in quality_rules.with_verdict(docs).collect()}
    for k, text in texts.items():
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        runs, covered = {}, set()
        for i in range(len(words) - 7):
            runs.setdefault(tuple(words[i : i + 8]), []).append(i)
        for places in runs.values():
            covered |= {i + j for i in places for j in range(8)} if len(places) > 1 else set()
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
        assert tuple(rows[k][c] for c in quality_rules.COUNTS) == expected
        assert rows[k].base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert not (rows[k].base_failed and rows[k].kept)
    assert quality_rules.with_verdict(empty).count() == 0


def test_line_rules_reject_from_their_threshold_on(spark):
    """Made-up texts of 20 lines with blank ones between, of which 6 or 7 repeat the first or are cut off."""
    lines = [f"line {k} has eight words and no more" for k in range(20)]
    texts = {("repeated lines", n): lines[:1] * n + lines[: 20 - n] for n in (6, 7)}
    texts |= {("cut-off lines", n): [f"{line}{end}" for line, end in zip(lines, ["...", "\u2026 "] * 3 + ["..."] * (n - 6) + ["."] * 14, strict=False)] for n in (6, 7)}
    table = spark.createDataFrame([(*key, "\n \n".join(own)) for key, own in texts.items()], "rule string, n int, text string")
    counted = quality_rules.with_counts(table)
    for rule in ("repeated lines", "cut-off lines"):
        assert {r.n: r.rejected for r in counted.where(F.col("rule") == rule).select("n", F.expr(quality_rules.RULES[rule]).alias("rejected")).collect()} == {6: False, 7: True}


def test_mix_comes_near_its_targets(docs, empty, texts):
    assert mixing.capped_targets([10, 100], [3, 1]) == [30, 80]
    mixture = mixing.mix(docs, shards=4)
    rows = mixture.collect()
    by_source = {}
    for r in rows:
        assert r.size == len(WORD.findall(texts[r.doc_id] or "")) and len(r.shards) == r.copies <= 3
        by_source.setdefault(r.source, []).append(r)
    for group in by_source.values():
        taken = sum(r.size * r.copies for r in group)
        assert abs(taken - group[0].target) <= max(r.size for r in group)
    assert mixing.mixed_rows(mixture).count() == sum(r.copies for r in rows)
    assert sorted(map(str, mixing.mix(docs, shards=4).collect())) == sorted(map(str, rows))
    assert mixing.mix(empty).count() == 0
    counts = np.array([5, 0, 40])
    assert (mixing.split_blocks(counts, 7, 1).sum(0) == counts).all()


def test_trees_learn_and_score_unseen_texts(spark, docs, empty):
    rng = np.random.default_rng(0)
    rows = rng.normal(size=(4000, 5))
    labels = ((rows[:, 0] > 0) ^ (rows[:, 3] > 0.5)).astype(float)
    forest = boosting.train(rows[:2000], labels[:2000])
    assert ((forest.probability(rows[2000:]) > 0.5) == labels[2000:]).mean() > 0.95
    marked = docs.select("doc_id", (F.col("doc_id") >= 60).cast("int").alias("quality"))
    learned = quality_model.quality_forest(docs, marked.union(spark.createDataFrame([(None, 1), (1, None)], "doc_id long, quality int")))
    scores = [r.quality_score for r in quality_model.with_quality(docs, learned).collect()]
    assert len(scores) == docs.count() and all(0 <= x <= 1 for x in scores)
    nothing = quality_model.quality_forest(empty, marked)
    assert quality_model.with_quality(empty, nothing).count() == 0


def test_page_text_is_the_article(spark):
    article = "<h1>Title &amp; more</h1><p>First <b>bold</b>word<br>next&nbsp;line<p>Second paragraph, which is rather long."
    page = '<html><head><title>x</title><script>var a = "<p>no</p>";</script></head><body><nav><ul><li><a href="/">Home</a></ul></nav>{}<footer>(c) us</footer></body></html>'
    rows = [(k, f"u{k}", page.format(f'<div class="ad">Buy {k}</div><article>{article}<div class="comments">Nice!</div></article>')) for k in range(40)]
    rows += [(90, "u", None), (91, "u", ""), (92, "u", "<article><p>cut off <a href='"), (93, None, "<" * 500)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in html_text.with_main_text(pages, html_text.page_forest(pages)).collect()}
    assert {found[k] for k in range(40)} == {"Title & more First boldword next line Second paragraph, which is rather long."}
    assert found[90] == found[91] == "" and found[92] == "cut off" and len(found) == len(rows)


@pytest.mark.parametrize(
    "around",
    [
        '<body class="single-post no-sidebar">{}</body>',
        '<body><form action="/">{}</form></body>',
        '<body><div class="has-sidebar">{}</div></body>',
        '<body><main><div class="row with-sidebar">{}</div></main></body>',
    ],
)
def test_names_around_a_page_do_not_blank_it(spark, around):
    """Made-up pages in which an outer element is named for the layout."""
    text = "A paragraph of the story, which is rather long and has no links."
    page = '<html>{}</html>'.format(around.format('<nav><a href="/">Home</a></nav><article><p>{0} {1}</article><div class="comments">Nice!</div>'))
    pages = spark.createDataFrame([(k, page.format(text, k)) for k in range(40)], "page_id long, html string")
    found = {r.page_id: r.text for r in html_text.with_main_text(pages, html_text.page_forest(pages)).collect()}
    assert found == {k: f"{text} {k}" for k in range(40)}


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ('<svg class="i"/><p>one<p>two', "one two"),
        ('<svg><title/><path d="M0"/><g><text>no</text></g></svg><p>one<p>two', "one two"),
        ("<button>no<p>one<div>two</div>", "one two"),
        ("<button>no<div>one</div><button><div>no</div></button>two", "one two"),
        ("<select><option>no<option>no<p>one</p>two", "one two"),
        ("<div><iframe src='x'></div>one<p>two", "one two"),
        ("<button-group>one</button-group><title-bar>two</title-bar>", "one two"),
        ("one<SCRIPT>'<p>no'</SCRIPT ><style>no</style> <textarea><p>no</textarea>two<script>no", "one two"),
        ("<p>o<svg><path/></svg>ne<noscript><div>no</div></noscript><template><p>no</p></template> two", "one two"),
    ],
)
def test_hidden_elements_end(source, text):
    page = html_text.Page(f"<article>{source}</article>")
    assert page.main_text(np.ones(len(page.parents))) == text


def test_articles_count_inside_other_marks():
    def landmarks(source):
        return [row[html_text._LANDMARK] for row in html_text.Page(source).rows[1:]]

    long = "long text " * 20
    assert landmarks(f'<div class="search"><article>short</article></div><div>{long}</div>') == [-1, 1, 0]
    assert landmarks(f'<aside><article>teaser</article></aside><article>{long}</article>') == [-1, -1, 1]
    assert landmarks(f'<article>short<div class="comments"><article class="comment">{long}</article></div></article>')[0] == 1
    assert landmarks(f'<article>{long}<div class="comments"><article class="comment">no</article></div></article>') == [1, -1, -1]


def test_index_finds_most_neighbours(spark):
    rng = np.random.default_rng(2)
    rows = rng.normal(size=(3000, 16))
    rows[100:140] = rows[100]
    bad = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (None, [1.0] * 16), (5004, [1.0])]
    table = spark.createDataFrame([(k, x.tolist()) for k, x in enumerate(rows)] + bad, "vec_id long, embedding array<double>")
    vectors = vector_index.usable_vectors(table)
    assert vectors.count() == 3000
    found = {}
    for r in vector_index.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    recall = []
    for k, near in found.items():
        scores = rows @ rows[k]
        assert len(near) == 20 and k not in dict(near) and np.allclose([s for _, s in near], scores[[i for i, _ in near]])
        best = [i for i in np.lexsort((np.arange(3000), -scores)) if i != k][:20]
        recall.append(len({i for i, _ in near} & set(best)) / 20)
    assert len(found) == 60 and np.mean(recall) >= 0.9
    assert all(near == sorted(near, key=lambda x: (-x[1], x[0])) for near in found.values())
    assert vector_index.nearest_vectors(vectors.limit(0), vectors.limit(0)).count() == 0


def test_shards_fit_their_limit(spark, docs, empty, texts):
    limit = 3000
    rows = sharding.with_shards(docs, limit).collect()
    sizes = {}
    for r in rows:
        sizes.setdefault(r.shard, []).append(len((texts[r.doc_id] or "").encode()))
    assert len(rows) == len(texts) and len(sizes) > 10
    assert all(sum(own) <= limit or len(own) == 1 for own in sizes.values())
    assert {(r.shard, r.shard_bytes, r.shard_rows) for r in rows} == {(k, sum(own), len(own)) for k, own in sizes.items()}
    assert not any(a != b and b.startswith(a) for a in sizes for b in sizes)
    one_key = spark.range(500).selectExpr("1L AS doc_id", "repeat('x', 100) AS text")
    assert sharding.with_shards(one_key, limit).select("shard").distinct().count() >= 500 * 100 // limit
    assert sharding.with_shards(empty).count() == 0


def test_rows_keep_their_shard_when_read_in_another_order(spark):
    # Each evaluation of this table deals its rows to other places, as a repeated task may.
    place = F.udf(lambda: os.urandom(1)[0], "int").asNondeterministic()
    moving = spark.range(2000).selectExpr("7L AS doc_id", "repeat('x', 50) AS text").withColumn("place", place()).repartition(5, "place")
    rows = sharding.with_shards(moving, 3000).collect()
    assert len(rows) == 2000 and all(r.shard is not None for r in rows)
    counts = {}
    for r in rows:
        counts[r.shard, r.shard_rows] = counts.get((r.shard, r.shard_rows), 0) + 1
    assert all(n == expected for (_, expected), n in counts.items())


def test_tool_calls_are_linked_and_ordered(spark):
    """Made-up turns: a call logged before the one it follows, wrong arguments, a circle, and calls and answers alone."""
    def calls(*each):
        return str([{k: v for k, v in zip(("id", "name", "arguments", "after"), x, strict=False) if v is not None} for x in each]).replace("'", "\u0001").replace('"', '\\"').replace("\u0001", '"')

    rows = [
        (1, 0, "user", "hello", None, None),
        (1, 1, "assistant", None, calls(("b", "add", "{}", "a")), None),
        (1, 2, "assistant", None, calls(("a", "add", "{}")), None),
        (1, 3, "tool", "4", None, "b"),
        (1, 4, "tool", "3", None, "a"),
        (2, 0, "assistant", None, calls(("c", "add", "{}", "d"), ("d", "add", "{}", "c")), None),
        (2, 1, "tool", "?", None, "lost"),
        (None, None, None, None, "no json", None),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, calls string, call_id string")
    schemas = {"add": {"properties": {"x": {"type": "integer"}}, "required": ["x"]}}
    events = tool_calls.linked_events(table, schemas).orderBy("conv_id", "place", "step", "turn", "call_id", "part").collect()
    assert [(r.event, r.call_id) for r in events if r.conv_id == 1] == [("message", None), ("message", None), ("message", None), ("call", "a"), ("result", "a"), ("call", "b"), ("result", "b")]
    problems = {(r.event, r.call_id): r.problems for r in events}
    assert problems["call", "a"] == ["missing x"] and problems["result", "lost"] == ["no call"]
    assert problems["call", "c"] == ["circular", "no result", "missing x"]
    checked = spark.createDataFrame([("add", '{"z": 1, "x": 2}'), ("add", '{"x": "2"}'), ("sub", "{}"), ("add", "[1]"), ("add", None)], "name string, json string").withColumn("args", F.try_parse_json("json"))
    found = [tuple(r) for r in checked.select(F.to_json("args"), tool_calls.argument_problems(schemas)).collect()]
    assert found[0] == ('{"x":2,"z":1}', []) and found[1][1] == ["x is not integer"] and found[2][1] == ["unknown tool"]
    assert found[3][1] == found[4][1] == ["arguments are no JSON object"]
