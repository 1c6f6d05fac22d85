"""Operators against brute force, exact round trips and held-out labels, on small rows made up here."""

from __future__ import annotations

import itertools
import random
import time

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from lakeshape.llm import curve_shards, decontamination, line_dedup, line_quality, ngram_join, page_text, state_model, subword, toxicity, vector_join

DOCS = "doc_id long, text string, gone string"


def prose(seed: int, count: int) -> list[str]:
    made = random.Random(seed)
    return ["".join(made.choice("abcdefghijklmnop") for _ in range(made.randint(2, 7))) for _ in range(count)]


def test_subwords_match_the_library():
    path = subword.default_model_path()
    model, library = subword.load_model(path), sentencepiece.SentencePieceProcessor(model_file=path)
    made = random.Random(2)
    texts = ["", " ", "a  b ", "\n\n x", "▁", "日本語 😀\x00", "aaaa" * 50, *("".join(made.choices("abcden  \n.,éß日0129", k=40)) for _ in range(500))]
    for text in texts:
        ids = library.encode(text, add_eos=True)
        assert model.encode(text) == ids
        assert model.decode(ids) == library.decode(ids)
        assert model.write(text) == (" ".join(map(str, ids)), library.decode(ids))


def test_remembered_subwords_stay_within_their_bound(monkeypatch):
    monkeypatch.setattr(subword, "CACHE_BYTES", 5000)
    path = subword.default_model_path()
    model, library = subword.SubwordModel(path), sentencepiece.SentencePieceProcessor(model_file=path)
    for i in range(60):
        text = f"{' '.join(prose(i, 20))} {''.join(prose(i, 60))}"  # the last run is a long one
        ids = library.encode(text, add_eos=True)
        assert model.write(text) == (" ".join(map(str, ids)), library.decode(ids))
        assert model.held < 12_000 and max(map(len, model.run_digits)) <= subword.LONGEST_REMEMBERED


def test_frequent_subwords_are_worked_out_once(monkeypatch):
    monkeypatch.setattr(subword, "CACHE_BYTES", 20_000)
    model, worked_out = subword.SubwordModel(subword.default_model_path()), []
    encode = model._encode_run
    monkeypatch.setattr(model, "_encode_run", lambda run: worked_out.append(run) or encode(run))
    for i in range(60):
        model.write(f"some frequent words {' '.join(prose(i, 20))}")
    assert len(worked_out) > 800  # several times what is remembered at once
    assert [worked_out.count(run) for run in (" some", " frequent", " words")] == [1, 1, 1]


def test_pieces_stay_apart_as_in_plain_merging():
    model = subword.load_model(subword.default_model_path())
    made = random.Random(4)
    pieces = sorted(model.ids)
    short = [piece for piece in pieces if len(piece) <= 3 and piece.strip(" ").isascii()]
    pairs = [(made.choice(some), made.choice(some)) for some in (pieces, short) for _ in range(5000)]
    pairs += itertools.product([" " * n for n in range(1, 17) if " " * n in model.ids], repeat=2)
    found = [model._stay_apart(pair) for pair in pairs]
    assert found == [model._merge("".join(pair)) == list(pair) for pair in pairs]
    assert 500 < sum(found) < len(pairs) - 500  # both answers are common


def test_subwords_of_odd_rows(spark):
    rows = [(1, "two words", "x"), (1, "two words", "x"), (None, None, None), (2, "", None)]
    found = subword.encode_documents(spark.createDataFrame(rows, DOCS)).collect()
    assert [r.n_tokens for r in found if r.decoded == ""] == [1, 1]
    assert sum(r.decoded == "two words" for r in found) == 2
    assert subword.encode_documents(spark.createDataFrame([], DOCS)).count() == 0


def brute_force_groups(rows: list[tuple]) -> dict[int, int]:
    sets = {}
    for doc_id, text, _ in rows:
        found = (text or "").lower().split()
        sets[doc_id] = {tuple(found[i : i + 5]) for i in range(max(len(found) - 4, 1))} if found else set()
    group = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {d: new if g == old else g for d, g in group.items()}
    return group


def test_near_duplicates_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 7)  # so that one group is cut into blocks
    monkeypatch.setattr(ngram_join, "LEADERS", 1)  # and some of its sets are left apart at first
    monkeypatch.setattr(ngram_join, "BUNDLE", 5_000)  # and texts look up their n-grams in several bundles
    made, rows = random.Random(4), [(0, None, None), (1, "", None), (2, " \n", None), (3, "Three short words", None), (4, "three SHORT words", None)]
    for family in range(6):
        base = prose(family, 120)
        for _ in range(12):
            copy = list(base)
            for _ in range(made.randint(0, 4)):
                copy[made.randrange(len(copy))] = "changed" + str(made.random())
            rows.append((len(rows), " ".join(copy), "x"))
    found = {r.doc_id: r.component_id for r in ngram_join.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == brute_force_groups(rows)
    assert ngram_join.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_counts_of_ngrams_are_added_up_one_slice_at_a_time():
    read = []

    def sliced():
        for part in (0, 0, 3, 9):
            read.append(part)
            keys, counts = np.array([5, 1 << 16], np.uint32), np.array([1, 3], np.uint32)
            bundles = np.array([7, 8], np.uint16)
            row = {"slice": part, "keys": keys.tobytes(), "bundles": bundles.tobytes(), "counts": counts.tobytes()}
            yield pa.RecordBatch.from_pylist([row], ngram_join.COUNTED)

    def ngrams(batch):
        """Bundle, slice, key and magnitude."""
        rows = [(row["bundle"], int(v)) for row in batch.to_pylist() for v in np.frombuffer(row["ngrams"], np.uint64)]
        return [(bundle, v >> 36, v >> 8 & 2**28 - 1, v & 255) for bundle, v in rows]

    found = ngram_join.repeated_ngrams(sliced())
    first = ngrams(next(found))
    assert read == [0, 0, 3]  # the next slice's first row ends a slice
    assert first == [(7, 0, 5, 1), (8, 0, 1 << 16, 3)]
    assert [ngrams(batch) for batch in found] == [[(8, 3, 1 << 16, 2)], [(8, 9, 1 << 16, 2)]]  # what occurs once is left out


def test_an_ngram_of_one_text_is_told_from_repeated_ones_close_to_it():
    repeated = np.array([(77 << 16 | 5) << 8 | 3], np.uint64)
    found = np.array([4, 5, 6], np.uint64) + np.uint64(77 << 16) << np.uint64(24)
    assert ngram_join.magnitudes(found, repeated).tolist() == [0, 3, 0]
    assert ngram_join.magnitudes(found, repeated[:0]).tolist() == [0, 0, 0]


def test_repeated_runs_lose_their_later_copies(spark):
    lines = [" ".join(prose(10 + i, 30)) for i in range(6)]
    rows = [
        (1, "\n".join(lines[:3]), "a"),
        (2, "\n".join(["own start", lines[1], lines[2], "own end"]), "b"),  # 60 repeated words
        (3, "\n".join(["other", lines[0], "alone"]), "c"),  # 30 repeated words stay
        (4, "\n".join([lines[3], lines[4], "", "x", lines[3], lines[4]]), "d"),  # repeats itself
        (5, None, None),
        (6, "", None),
    ]
    found = {r.doc_id: (r.text, r.gone) for r in line_dedup.drop_repeated_runs(spark.createDataFrame(rows, DOCS)).collect()}
    assert found[2] == ("own start\nown end", "b")
    assert found[4] == ("\n".join([lines[3], lines[4], "", "x"]), "d")
    assert all(found[i] == (text, gone) for i, text, gone in rows if i in (1, 3, 5, 6))
    assert line_dedup.drop_repeated_runs(spark.createDataFrame([], DOCS)).count() == 0


def test_leaks_are_found_with_a_word_changed(spark):
    item, other = prose(31, 60), prose(32, 40)
    changed = [*item[:30], "changed", *item[31:]]
    half = item[:25]
    rows = [
        (1, " ".join([*prose(40, 50), *item, *prose(41, 20)]), ""),
        (2, " ".join([*prose(42, 9), *changed]).upper(), ""),
        (3, " ".join([*half, *prose(43, 80)]), ""),
        (None, " ".join(other), ""),
        (5, None, ""),
        (6, "", ""),
    ]
    items = spark.createDataFrame([(7, " ".join(item)), (8, "\n".join(other)), (9, "too short"), (10, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.find_leaks(spark.createDataFrame(rows, DOCS), items).collect()}
    assert set(found) == {(1, 7), (2, 7), (None, 8)}
    assert found[1, 7].first_word == 50 and found[1, 7].similarity == 1
    assert found[2, 7].similarity == pytest.approx(51 / 61)


def test_leaks_are_found_between_lined_up_windows(spark):
    item = prose(33, 58)
    copy = ["first", *item[1:29], "two", "more", *item[29:-1], "last"]
    moved = [*item[29:], *item[:29]]
    rows = [(1, " ".join([*prose(44, 30), *copy, *prose(45, 30)]), ""), (2, " ".join([*prose(46, 30), *moved, *prose(47, 30)]), "")]
    found = decontamination.find_leaks(spark.createDataFrame(rows, DOCS), spark.createDataFrame([(7, " ".join(item))], "item_id long, text string"))
    assert {r.doc_id: (r.first_word, r.similarity) for r in found.collect()} == {1: (31, 0.8), 2: (30, pytest.approx(50 / 58))}


def test_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_join, "CELL", 12)  # several levels of cells
    monkeypatch.setattr(vector_join, "PIVOTS", 5)
    monkeypatch.setattr(vector_join, "LEAF", 8)
    made = np.random.default_rng(6)
    centres = made.normal(size=(30, 8))
    vectors = [(centres[i % 30] + made.normal(size=8) * 0.07).astype(np.float32).tolist() for i in range(200)]
    rows = [(i, v, i % 2) for i, v in enumerate([*vectors, vectors[0], vectors[0]])]
    odd = [(900, None, 1), (901, [0.0] * 8, 1), (902, [float("nan")] * 8, 1), (903, [None] * 8, 1), (904, vectors[0], None)]
    found = {r.vec_id: r for r in vector_join.near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")).collect()}
    units = np.array([v for _, v, _ in rows], float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    labels = np.array([label for *_, label in rows])
    linked = (units @ units.T >= 0.98) & (labels[:, None] == labels)
    assert [found[i].n_links for i in range(len(rows))] == (linked.sum(1) - 1).tolist()
    group = np.arange(len(rows))
    for _ in rows:
        group = np.array([group[near].min() for near in linked])
    assert [found[i].component_id for i in range(len(rows))] == group.tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i, *_ in odd)


def test_page_text_drops_the_template(spark):
    def page(i: int, url: str | None = None) -> tuple:
        body = f"<nav>Menu</nav><div><span>Same on all</span></div><div><h1>Title &amp; {i}</h1><p>Te<b>x</b>t\n {i}<br>end</div><div class='comments'>Hi</div>"
        return i, url or f"https://a.example/{i}", f"<html><head><title>t</title></head><body><script>var x='<p>'</script>{body}</body></html>"

    rows = [*(page(i) for i in range(8)), page(8, "https://b.example/"), (9, None, None), (10, "x", "")]
    found = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Title & 3 Text 3 end"
    assert found[8] == "Same on all Title & 8 Text 8 end"
    assert found[9] == found[10] == ""


def texts_of(spark, bodies: list[str]) -> list[str]:
    rows = [(i, f"https://a.example/{i}", f"<html><body>{body}</body></html>") for i, body in enumerate(bodies)]
    found = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


def test_copied_articles_are_no_template(spark):
    own = [" ".join(prose(100 + i, 30)) for i in range(40)]
    copied = [" ".join(prose(200 + i, 30)) for i in range(4)]
    paragraphs = "".join(f"<p>{p}</p>" for p in copied)
    shared = "<div>On some pages</div>"
    bodies = [f"<article><div>{paragraphs}</div></article>"] * 8  # whole copies
    bodies += [f"{shared}<div>{paragraphs}<p>Read {i} times until today</p></div>" for i in range(8)]  # nearly whole ones
    bodies += [f"{shared if i < 6 else ''}<div><p>{text}</p></div>" for i, text in enumerate(own)]
    found = texts_of(spark, bodies)
    assert found[:8] == [" ".join(copied)] * 8
    assert found[8:16] == [" ".join([*copied, f"Read {i} times until today"]) for i in range(8)]
    assert found[16:] == own  # 14 of 56 pages are enough for a template


def test_names_of_elements_do_not_cost_the_article(spark):
    bodies = [
        '<div class="layout with-sidebar"><article><h2 id="related-work">Related work</h2><section id="search">On search</section></article></div>',
        '<div class="sidebar"><main>Main text<div class="ads">Buy</div></main></div>',
        '<div class="layout with-sidebar"><h2 id="comments">Comments</h2><p>Text</p></div><div class="comments">Hi</div>',
        '<main>Main text<aside><article>Teaser</article></aside></main>',
    ]
    assert texts_of(spark, bodies) == ["Related work On search", "Main text", "Comments Text", "Main text"]


def test_forms_and_stray_quotes_cost_no_text(spark):
    bodies = [
        "<form action='x'><div><p>A page inside a form, as old sites have it.</p><label>Name</label><input><button>Send</button></div></form>",
        "<p>Long enough to be the text of this page.</p><form>Search this site <input></form>",
        """<p class="a"">Hello</p><p>Mid</p><p class="b" id="c"">World</p>""",
        "<p title='a > b'>1 < 2 <b>and</b></p><p>Advertisement</p><a href=x title=\"it's\">it's</a>",
    ]
    assert texts_of(spark, bodies) == ["A page inside a form, as old sites have it.", "Long enough to be the text of this page.", "Hello Mid World", "1 < 2 and it's"]


def test_short_steps_stay_in_articles(spark):
    own = [" ".join(prose(400 + i, 30)) for i in range(8)]
    assert texts_of(spark, [f"<article><div>Step one</div><p>{text}</p></article>" for text in own]) == [f"Step one {text}" for text in own]


@pytest.mark.parametrize("page", ["<" + "a" * 1_000_000, "<a " * 300_000, "<p>word " * 120_000, '<p a="' * 160_000, "x < y " * 160_000, "<form><div>" * 90_000])
def test_a_million_characters_take_a_moment(page):
    started = time.process_time()
    page_text._read(page)
    assert time.process_time() - started < 5


def test_template_blocks_go_as_a_whole(spark):
    own = [" ".join(prose(300 + i, 30)) for i in range(8)]
    site = "<div>Site of the year <ul><li>A</li></ul></div>"
    notice = "<p>All texts are free to share</p>"
    assert texts_of(spark, [f"{site}<div><p>{text}</p></div>" for text in own]) == own
    assert texts_of(spark, [f"<article><p>{text}</p>{notice}<ul><li>salt</li><li>{text}</li></ul></article>" for text in own]) == [f"{t} salt {t}" for t in own]


def test_curve_visits_neighbours_and_cuts_even_shards(spark):
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    path = cells[np.argsort(curve_shards.hilbert_index(cells, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()
    rows = spark.range(101).select("id", (F.col("id") % 7).alias("a"), F.when(F.col("id") % 5 > 0, F.concat(F.lit("s"), F.col("id") % 3)).alias("b"))
    found = curve_shards.shard_by_curve(rows, ["a", "b"], 4, ["id"]).toPandas()
    assert sorted(found.id) == list(range(101))
    assert sorted(found.groupby("shard").size()) == [25, 25, 25, 26]
    assert all(sorted(part.slot) == list(range(len(part))) for _, part in found.groupby("shard"))


def test_strings_with_a_common_beginning_get_cells_of_their_own(spark, tmp_path):
    rows = spark.range(400).select("id", F.format_string("https://site.example/%03d", F.expr("id * 37 % 400")).alias("url"))
    rows = rows.unionByName(spark.createDataFrame([(400, None)], "id long, url string"))
    sharded = curve_shards.shard_by_curve(rows, ["url"], 8, ["id"])
    ranges = sharded.groupBy("shard").agg(F.min("url").alias("low"), F.max("url").alias("high")).orderBy("shard").collect()
    overlaps = [a.high[-3:] > b.low[-3:] and int(a.high[-3:]) - int(b.low[-3:]) > 20 for a, b in zip(ranges, ranges[1:], strict=False)]
    assert len(ranges) == 8 and not any(overlaps)
    curve_shards.write_shards(sharded, f"{tmp_path}/shards")
    found = spark.read.parquet(f"{tmp_path}/shards")
    assert sorted(map(tuple, found.select("id", "url", "shard", "slot").collect())) == sorted(map(tuple, sharded.select("id", "url", "shard", "slot").collect()))
    assert len(list((tmp_path / "shards").glob("shard=*/*.parquet"))) == 8


def test_training_counts_every_token_and_move_once():
    random_ = np.random.default_rng(3)
    texts = [random_.integers(0, 5, n).astype(np.uint16) for n in (1, 255, 256, 257, 1500)]
    rows, counted = state_model._segments(texts)
    assert sorted(rows[counted].tolist()) == sorted(np.concatenate(texts).tolist())
    emit, move = random_.dirichlet(np.ones(5), 8).T, random_.dirichlet(np.ones(8), 8)
    model = state_model._Model(np.full(8, 1 / 8), move, emit)
    found = model.expect(rows, counted)
    whole = [model.expect(t[None].astype(np.int64), np.ones((1, len(t)), bool)) for t in texts]
    for part, exact in zip(found, map(sum, zip(*whole, strict=True)), strict=True):
        assert part == pytest.approx(exact, rel=1e-3)


def test_lines_of_boilerplate_are_judged_bad(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    field = line_quality.train_field(docs, labels.filter(~held_out))
    scored = line_quality.score_quality(docs, field).join(labels.filter(held_out), "doc_id").select("line_quality", "quality").toPandas()
    good = scored.line_quality >= line_quality.CUT
    assert (good[scored.quality == 1].mean() + 1 - good[scored.quality == 0].mean()) / 2 > 0.7
    odd = line_quality.score_quality(spark.createDataFrame([(1, None, "x"), (1, "", None), (None, "\n \n", "x")], DOCS), field).collect()
    assert len({r.line_quality for r in odd}) == 1 and [r.gone for r in odd] == ["x", None, "x"]
    assert line_quality.score_quality(spark.createDataFrame([], DOCS), line_quality.LineField()).count() == 0


def test_line_marginals_sum_over_all_labellings():
    random_ = np.random.default_rng(5)
    field = line_quality.LineField()
    field.weights, field.moves = random_.normal(size=len(field.weights)), random_.normal(size=(2, 2))
    features = random_.normal(size=(5, len(field.weights)))
    good, total = np.zeros(5), 0.0
    for labels in itertools.product((0, 1), repeat=5):
        odds = sum((label - 0.5) * value for label, value in zip(labels, features @ field.weights, strict=True))
        weight = np.exp(odds + sum(field.moves[a, b] for a, b in itertools.pairwise(labels)))
        total += weight
        good += weight * np.array(labels)
    assert field.marginals(features, np.zeros(5, int))[0] == pytest.approx(good / total)


def test_hidden_states_beat_word_shares(spark):
    made = random.Random(8)
    halves = prose(50, 40), prose(51, 40)
    rows = [(i, " ".join(made.choices(halves[i % 2], k=60)), None) for i in range(200)] + [(200, None, None)]
    found = {r.doc_id: r for r in state_model.score_documents(spark.createDataFrame(rows, DOCS), F.col("doc_id") % 7 != 2).collect()}
    tested = [r for r in found.values() if r.held_out]
    assert sum(r.score for r in tested) > sum(r.base_score for r in tested)
    assert found[200].n_tokens == 1 and all(r.n_tokens == 61 for i, r in found.items() if i < 200)


def test_forward_recursion_sums_over_all_state_paths():
    random_ = np.random.default_rng(1)
    states = state_model.STATES
    emit, move = random_.dirichlet(np.ones(5), states).T, random_.dirichlet(np.ones(states), states)
    model = state_model._Model(np.full(states, 1 / states), move, emit)
    total = sum(emit[0, a] * emit[3, b] * move[a, b] / states for a in range(states) for b in range(states))
    assert model.log10([np.array([0, 3]), np.array([2])])[0] == pytest.approx(np.log10(total))


def test_toxic_words_are_learned(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.train_classifier(docs, labels.filter(~held_out))
    scored = toxicity.score_toxicity(docs, model).join(labels.filter(held_out), "doc_id").select("toxicity", "toxic").toPandas()
    clean = scored[scored.toxic == 0]
    assert (clean.toxicity < 0.5).mean() > 0.9
    assert scored[scored.toxic == 1].toxicity.mean() > clean.toxicity.mean()
