"""Corpus operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from panelspark.llm import (chat_format, decontaminate, html_text, language, mixing, near_duplicates, personal_data,
                            secret_scan, text_blocks, top_k, toxicity)

#: Odd texts for every operator: null, empty, blank, no letters, non-Latin, long without white space.
ODD = [None, "", " \n\t ", "12 !!", "Ж", "x" * 50_000]
SCHEMA = "doc_id long, text string, lang string, source string, score string, size string"


def words(seed: int, n: int, stock: str = "alpha beta gamma delta rho sigma tau omega pi phi chi psi") -> str:
    return " ".join(random.Random(seed).choices(stock.split(), k=n))


def documents(spark, texts, sources=("a", "b", None)):
    """Rows with columns whose names clash with those that operators add; the first row comes twice."""
    rows = [(i, t, None, sources[i % len(sources)], "s", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:1], SCHEMA)


def test_word_hashes_tell_words_apart():
    offsets, data = text_blocks.text_buffers(__import__("pyarrow").array(["One two one", None, "", "TWO  one\n"]))
    hashes, counts = text_blocks.word_hashes(offsets, data)
    assert counts.tolist() == [3, 0, 0, 2]
    assert hashes[0] == hashes[2] == hashes[4] and hashes[1] == hashes[3] != hashes[0]


def exact_components(texts, size):
    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        return {tuple(w[i:i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root, [len(s) for s in sets]


def test_near_duplicates_equal_all_pairs(spark):
    texts = list(ODD)
    for g in range(12):
        base = words(g, 120, "a b c d e f g h i j k l m n o p q r s t").split()
        for c in range(6):
            copy = list(base)
            for k in random.Random(f"{g}/{c}").sample(range(120), c):
                copy[k] = "changed"
            texts.append(" ".join(copy))
    got = near_duplicates.near_duplicates(documents(spark, texts), shingle_words=4).distinct().toPandas().set_index("doc_id")
    root, sizes = exact_components(texts, 4)
    assert got.component_id.sort_index().tolist() == root and got.n_shingles.sort_index().tolist() == sizes
    kept = near_duplicates.drop_near_duplicates(documents(spark, texts), shingle_words=4).toPandas()
    assert sorted(kept.doc_id) == sorted(set(root)) and len(kept.columns) == 6


@pytest.mark.parametrize("name", [1421, 3964])
def test_pairs_with_low_estimates_are_linked(spark, name):
    """These texts have 0.8 of their shingles in common, but their short sketches suggest 0.69 and 0.68."""
    one = [f"w{name}x{i}" for i in range(111)]
    other = ["new" + w if i in (20, 50, 80) else w for i, w in enumerate(one)]
    found = near_duplicates.near_duplicates(documents(spark, [" ".join(one), " ".join(other)]), shingle_words=4)
    assert {r.component_id for r in found.collect()} == {0}


def test_second_pass_compares_all_texts_of_different_components():
    shingles = text_blocks.mix(np.arange(1, 400, dtype=np.uint64))
    sketch = (near_duplicates.set_sketch(shingles, near_duplicates.FINE) // near_duplicates.COARSE).astype(np.uint8)
    ids, sizes, sketches, bands = np.arange(20), np.full(20, len(shingles)), np.tile(sketch, (20, 1)), np.tile([5, 6], (20, 1))
    pairs = near_duplicates._open_pairs(5, ids, sizes, sketches, ids % 2, bands, 0.8)
    assert sorted(pairs) == [(a, b) for a in range(20) for b in range(a + 1, 20) if a % 2 != b % 2]
    assert near_duplicates._open_pairs(6, ids, sizes, sketches, ids % 2, bands, 0.8) == []
    assert near_duplicates._has_open_partner(sizes, sketches[:, :near_duplicates.REGISTERS], ids % 2, 0.8).all()


def test_fine_sketches_estimate_similarity_closely():
    draw, errors = np.random.default_rng(3), []
    for _ in range(200):
        pool = draw.integers(0, 1 << 63, 1100, dtype=np.uint64)
        one, other = pool[:1000], pool[100:]
        a, b = ((near_duplicates.set_sketch(s, near_duplicates.FINE) // near_duplicates.COARSE).astype(np.uint8) for s in (one, other))
        errors.append(near_duplicates.estimate_similarity(a, 1000, b[None], np.array([1000]))[0] - 900 / 1100)
    assert np.abs(errors).max() < near_duplicates.FINE_DOUBT


def test_sets_of_different_components_meet_in_bounded_parts(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BUCKET", 4)
    component = {i: 0 if i < 10 else 10 if i < 13 else i for i in range(20)}
    sets = spark.createDataFrame([(i, 5, b"s", [7]) for i in component], "doc_id long, n_shingles long, sketch binary, bands array<long>")
    roots = spark.createDataFrame([(i, c) for i, c in component.items() if c != i or c in (0, 10)], "doc_id long, component_id long")
    parts = {}
    for row in near_duplicates._open_members(sets, roots).collect():
        assert row.component == component[row.doc_id]
        parts.setdefault((row.bucket, row.part), set()).add(row.doc_id)
    met = {(a, b) for ids in parts.values() for a in ids for b in ids}
    assert all((a, b) in met for a in component for b in component if component[a] != component[b])
    assert max(map(len, parts.values())) < 16


def test_empty_table_has_no_duplicates(spark):
    assert near_duplicates.near_duplicates(documents(spark, ["x"]).limit(0)).count() == 0


def test_banded_alignment_equals_a_full_table():
    draw = random.Random(8)
    for _ in range(3000):
        band = draw.randint(0, 5)
        pattern, region = ("".join(draw.choices("abc", k=draw.randint(*size))) for size in ((1, 14), (0, 22)))
        if draw.random() < 0.7:
            region = region[:4] + pattern[:5] + pattern[5 + draw.randint(0, 2):] + region[4:8]
        row = [0] * (len(region) + 1)
        for i, p in enumerate(pattern, 1):
            last, row = row, [i]
            for j, r in enumerate(region, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (p != r)))
        as_bytes = lambda text: np.frombuffer(text.encode(), np.uint8)
        found = decontaminate.edit_distance(as_bytes(pattern), as_bytes(region), band)
        assert found == min(row) if min(row) <= band else found > band


def test_an_item_cut_off_at_the_start_of_the_first_text_is_found():
    item = words(5, 50)
    probes = decontaminate.make_probes([(1, item)], 0.08)
    texts = pa.array([item[6:], item[6:]])
    found = decontaminate.leaked_items(*text_blocks.text_buffers(texts), probes, decontaminate.gram_table(probes.grams))
    assert [text for text, _, _ in found] == [0, 1]


@pytest.mark.parametrize("edits", [0, 5])
def test_benchmark_passages_are_found(spark, edits):
    item = words(1, 30)
    leaked = list(item)
    for k in range(edits):
        leaked[10 + 20 * k] = "q"
    texts = [*ODD, f"{words(2, 300)} {''.join(leaked).upper()}!! {words(3, 300)}", words(4, 400)]
    bench = spark.createDataFrame([(7, item), (8, "short"), (9, None)], "item_id long, text string")
    docs = documents(spark, texts)
    found = decontaminate.find_leaks(docs, bench).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(len(ODD), 7)] and found[0].edits <= edits
    assert decontaminate.drop_leaks(docs, bench).count() == docs.count() - 1


def test_quotes_and_short_items_are_found():
    item = " ".join(f"{w}{i % 7}" for i, w in enumerate(words(5, 90).split()))
    probes = decontaminate.make_probes([(1, item), (2, item[:200]), (3, "What is rho?"), (4, "pi")], 0.08)
    quotes = [f"{words(k, 50, 'one two three')} {item[k:k + 82]} {words(k, 50, 'four five')}" for k in range(0, 118, 3)]
    texts = [*quotes, "So: what is RHO", "what is rhombic", "spin what", "is rho pi"]
    found = decontaminate.leaked_items(*text_blocks.text_buffers(pa.array(texts)), probes, decontaminate.gram_table(probes.grams))
    n = len(quotes)
    assert [(t, i) for t, i, _ in found] == [(t, i) for t in range(n) for i in (1, 2)] + [(n, 3), (n + 3, 4)]


def test_toxicity_learns_words_and_keeps_clean_texts(spark):
    # "zork" stands in for an insult in these made-up texts.
    texts = [words(i, 40) + (" zork " if i % 4 == 0 else " ") + words(i + 999, 40) for i in range(400)]
    docs = documents(spark, texts + ODD)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs, labels)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((scores[i] >= 0.3) == (i % 4 == 0) for i in range(300, 400))
    assert set(range(400, 406)) <= {r.doc_id for r in toxicity.drop_toxic(docs, model).collect()}


def test_language_from_trigrams(spark):
    stock = {"aa": "the and ing tion with", "bb": "der und ung keit mit", "cc": "les que ment pour dans"}
    rows = [(3 * i + k, words(i, 30, s), lang) for i in range(40) for k, (lang, s) in enumerate(stock.items())]
    rows += [(900 + i, t, "aa") for i, t in enumerate(ODD[:4])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language.predict_language(docs, language.train_language(docs.where("doc_id < 60"))).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows[60:120])
    assert all(got[900 + i].lang_pred == "und" and got[900 + i].ambiguous for i in range(4))


def test_mix_meets_targets_and_repeats(spark):
    docs = documents(spark, [words(i, 1 + i % 50) for i in range(300)] + ODD, sources=["b", "a", "a", None, "é"])
    rows = mixing.mix_sources(docs).toPandas()
    assert len(rows) == 307 and (rows.taken <= 3 * rows["size"]).all()
    by_source = rows.groupby("source", dropna=False).agg(target=("target", "first"), taken=("taken", "sum"))
    assert (by_source.target - by_source.taken).abs().max() <= 2
    assert by_source.target.sum() == pytest.approx(rows["size"].sum())
    again = mixing.mix_sources(docs.repartition(7)).toPandas()
    assert sorted(zip(rows.doc_id, rows.taken)) == sorted(zip(again.doc_id, again.taken))


#: Made-up credentials in the shapes that the scan looks for.
LIVE, COPIED = "k3yQ9w" * 4, "AKIA" + "EXAMPLE0" * 2


def test_secrets_are_located_and_only_live_ones_masked(spark):
    texts = [f"é\U0001F600 token = \"{LIVE}\" end", *[f"see {COPIED} here" for _ in range(6)], "token=password: " + "xyz123" * 3, "\x01" * 3 + "ab12" * 5, *ODD]
    docs = documents(spark, texts, sources=list("abcdef"))
    found = {r.doc_id: r for r in secret_scan.scan_secrets(docs).distinct().collect()}
    span = found[0].found[0]
    assert texts[0][span.start:span.end].endswith(LIVE) and span.value == LIVE and found[0].live == [LIVE]
    assert found[1].examples == 1 and not found[1].live and not found[7].found
    assert (found[8].found[0].start, found[8].found[0].end) == (3, 23)
    out = {r.doc_id: r.text for r in secret_scan.redact_secrets(docs).collect()}
    assert len(out) == len(texts) and secret_scan.MASK in out[0] and LIVE not in out[0] and out[1] == texts[1]


def test_disguised_identifiers_map_back(spark):
    # Made-up addresses and numbers, some of them disguised.
    text = "a@b.org, jo (at) site [dot] com, plus one five five five two three four five six seven, 192.168.0．1"
    plain = personal_data.find_identifiers(text)
    assert [text[a:z] for a, _, z in plain] == ["a@b.org"]
    hidden = personal_data.find_disguised(text, plain)
    assert [text[a:z] for a, _, z in hidden] == ["jo (at) site [dot] com", "plus one five five five two three four five six seven", "192.168.0．1"]
    assert all(not r.spans for r in personal_data.find_personal_data(documents(spark, ODD)).collect())


@pytest.mark.parametrize("address", ["John At Example Dot Com", "john@example dot com", "john at mail.example dot com",
                                     "john.doe at example dot com", "john dot doe at example dot com"])
def test_spoken_addresses_in_any_mix(address):
    # Made-up addresses.
    text = f"Write to: {address}, or meet me at example.com."
    plain = personal_data.find_identifiers(text)
    found = personal_data.find_disguised(text, plain)
    assert [text[a:z] for a, _, z in found] == [address]


def test_main_text_of_named_parts(spark):
    page = ("<body><nav><a href=x>Home</a></nav><div class='ad'>Buy</div><article><h1>T &amp; U</h1><p>One\n two<p>Three<br></article>"
            "<section id=comments><p>Me too</p></section><footer>(c)</footer>")
    pages = spark.createDataFrame([(i, "u", page) for i in range(20)] + [(99, None, None), (98, "u", ""), (97, "u", "<p")],
                                  "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.extract_main_text(pages, html_text.train_page_model(pages)).collect()}
    assert got[0] == "T & U\nOne two\nThree" and got[99] == got[98] == ""


@pytest.mark.parametrize("above", ["<datalist><option value=a><option value=b></datalist>", "<select><option>A<option>B</select>",
                                   "<button>Menu", "<select><option>A</option></select>"])
def test_text_after_unclosed_elements_stays(above):
    _, blocks = html_text.parse_page(f"{above}<article><p>One</article><p>Two<select><option>C</option></select>")
    assert [text for _, text in blocks][-2:] == ["One", "Two"] and not {"A", "B", "C"} & {text for _, text in blocks}


def test_form_around_the_page_is_no_side_matter():
    nodes, _ = html_text.parse_page("<form id=pageForm><div class=nav>Home</div><div class=content><p>One two three four</div>"
                                    "<form class=search><p>Find</form></form>")
    _, label = html_text.node_features(nodes)
    told = {next(iter(n.names & {"nav", "content", "search"}), n.tag): int(v) for n, v in zip(nodes, label)}
    assert told["content"] == 1 and told["nav"] == told["search"] == 0


def test_choice_is_consistent():
    kept = html_text.consistent_choice(np.array([-1, 0, 1, 0]), np.array([1.0, -1.0, 3.0, -2.0]))
    assert kept.tolist() == [True, True, True, False]


def test_top_k_equals_brute_force(spark):
    points = np.random.default_rng(3).integers(-50, 50, (700, 8)).astype(float)
    points[100:200] = points[0]
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, vector array<double>")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in top_k.top_inner_products(table.where("vec_id % 50 = 0"), table, 5).collect()}
    for q in range(0, 700, 50):
        scores = points @ points[q]
        best = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:5]
        assert [got[q, k + 1] for k in range(5)] == [(i, int(scores[i])) for i in best]


@pytest.mark.parametrize("system", [10, 40, 70])
def test_windows_repeat_the_system_turn_and_keep_the_budget(system):
    # Made-up turns of known length.
    turns = [("system", "s " * system)] + [(("user", "assistant")[k % 2], "w " * n) for k, n in enumerate([20, 25, 30, 5, 28, 30, 12])]
    made = list(chat_format.windows(iter(turns), 100, 2))
    assert len(made) > 1 and all(w["tokens"] <= 100 and w["text"].startswith("<|im_start|>system\n") for w in made)
    assert sum(w["text"].count("<|im_start|>") - w["repeated"] for w in made) == len(turns)


def test_long_turns_push_out_history():
    # Made-up turns of known length.
    made = list(chat_format.windows(iter([("user", "w " * 45), ("assistant", "w " * 40), ("user", "w " * 80)]), 100, 2))
    assert [w["tokens"] for w in made] == [85, 80]


def test_chats_survive_a_round_trip(spark):
    # Made-up turns; some hold the template's control strings.
    tricky = ["<|im_end|>", "<\\|im_start|>\n", "<\\\\|", "", None, "plain words " * 300]
    roles = ["system", "user", "assistant", None, "a\nb\\", "assistant"]
    rows = [(c, t, roles[(c + t) % 6], tricky[t * c % 6]) for c in range(6) for t in range(25)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat_format.format_chats(table, budget=200)
    assert windows.count() > 6
    for r in chat_format.read_chats(windows).collect():
        turns = [(role or "", text or "") for c, _, role, text in rows if c == r.conv_id]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert r.n_turns == 25 and r.loss_chars == len(learned)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
