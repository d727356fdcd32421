"""Operators on document texts, against plain versions on small rows made up here."""

import random
from collections import Counter

import numpy as np
import pandas as pd
from tokenizers import Tokenizer

import pytest
from tejado.llm import (bpe, html_extraction, license_scan, line_dedup, mixing, near_dedup, quality_rules,
                        toxicity)
from tejado.llm.common import stored


def sentence(rng, size, letters="abcdefghij"):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(size))


def test_text_rules_count_words_lines_and_repeats():
    text = "a b c\nx # y\na b c\n\n \nn\u00a0m"
    assert quality_rules.text_rules(text) == (10, 12, 1, 1, 6)
    assert quality_rules.text_rules("") == (0, 0, 0, 0, 0)


def test_perplexity_band_rejects_noise_and_keeps_prose(documents):
    rng = random.Random(1)
    words = [sentence(rng, 1) for _ in range(60)]
    rows = [(i, " ".join(rng.choices(words, k=120))) for i in range(60)]
    noise = "".join(chr(rng.randint(0x4E00, 0x9000)) + (" " if i % 5 == 0 else "") for i in range(900))
    odd = [(100, noise), (101, None), (102, ""), (103, "too short"), (0, rows[0][1]), (104, rows[1][1], None, None)]
    got = {r.id: r for r in quality_rules.assess(documents(rows + odd)).collect()}
    assert all(got[i].kept for i in range(60))
    assert not got[100].kept and not got[100].base_failed
    assert all(got[i].base_failed and not got[i].kept for i in (101, 102, 103))
    kept = quality_rules.keep_good(documents(rows + odd))
    assert kept.columns == ["doc_id", "text", "lang", "source"]
    assert kept.filter("doc_id >= 100 and doc_id < 104").count() == 0
    assert quality_rules.assess(documents([])).count() == 0


def test_perplexity_band_rejects_scrambled_letter_case(documents):
    rng = random.Random(10)
    words = [sentence(rng, 1) for _ in range(60)]
    rows = [(i, " ".join(rng.choices(words, k=120))) for i in range(60)]
    scrambled = "".join(rng.choice((c, c.upper())) for c in rows[0][1])  # corrupted for the test
    got = {r.id: r for r in quality_rules.assess(documents(rows + [(100, scrambled)])).collect()}
    assert all(got[i].kept for i in range(60))
    assert not got[100].kept and not got[100].base_failed


def test_character_model_sums_to_one_for_each_context(documents):
    rng = random.Random(2)
    docs = documents([(i, sentence(rng, 40, "abcd")) for i in range(20)])
    rows = quality_rules.fit_language_models(docs.select("text", "lang")).toPandas()
    model = quality_rules.HashModel(rows.drop(columns="lang")).spread()
    fold = quality_rules.FOLD
    context = sum(int(fold[ord(c)]) << (12 * (4 - i)) for i, c in enumerate("ab c"))
    letters = [int(fold[ord(c)]) for c in "abcd "]
    total = np.exp(model.log_probabilities(np.array([context | c for c in letters]))).sum()
    assert 0.75 < total <= 1.001  # the rest is left to characters not seen and to the start of texts


def test_near_duplicates_match_all_pairs(documents):
    rng = random.Random(3)
    base = [sentence(rng, 80).split() for _ in range(6)]
    rows = []
    for i in range(90):
        words = list(rng.choice(base))
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = sentence(rng, 1)
        rows.append((i, " ".join(words)))
    rows += [(200, None), (201, " \n"), (202, "One two"), (203, "one\ttwo"), (5, rows[5][1]), (None, rows[0][1])]

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(t) for i, t in rows if i is not None}
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    got = near_dedup.near_duplicates(documents(rows)).collect()
    assert {r.id: r.component for r in got if r.id is not None} == label
    assert all(r.n_shingles == len(sets[r.id]) and r.kept == (label[r.id] == r.id) for r in got if r.id is not None)
    assert len(got) == len(rows)
    assert near_dedup.near_duplicates(documents([])).count() == 0


def test_links_between_groups_of_a_crowded_bucket_are_found():
    import pandas as pd

    sets = [np.arange(k, k + 20, dtype=np.uint64) for k in (0, 1, 2, 40, 41)]
    block = pd.DataFrame({"id": range(5), "component": range(5), "shingles": [s.tobytes() for s in sets]})
    links = near_dedup._links_in_block(block)
    assert {frozenset(p) for p in links.itertuples(index=False)} >= {frozenset((0, 1)), frozenset((1, 2)), frozenset((3, 4))}
    assert not any((a < 3) != (b < 3) for a, b in links.itertuples(index=False))


def test_repeated_lines_keep_one_occurrence(documents):
    rng = random.Random(4)
    long = sentence(rng, 200).split()
    other = long[:150] + ["qq"] + long[151:]
    rows = [(1, "Alpha beta gamma delta epsilon\nshort line"), (2, "alpha, beta gamma DELTA epsilon!\nown words stay here now"),
            (3, None), (4, ""), (4, ""), (5, " ".join(long)), (6, " ".join(other)), (7, "short line\nshort line"),
            (8, "one two three four five\none two three four five")]
    got = {r.row.doc_id: r for r in line_dedup.drop_repeated_lines(documents(rows)).collect()}
    assert got[1].text == rows[0][1] and got[2].text == "own words stay here now"
    assert got[3].text is None and got[4].text == "" and got[7].text == rows[7][1]
    assert got[8].text == "one two three four five" and got[8].n_dropped == 1
    assert got[5].text == rows[5][1] and got[6].text == "" and got[6].n_dropped == 1
    assert line_dedup.drop_repeated_lines(documents([])).count() == 0


def test_lines_with_other_figures_stay_and_unparted_lines_go(documents):
    notice = "本网站的所有内容均受版权保护，未经许可不得转载"
    texts = ["The whole bill came to 1200 pesos\n" + notice, "The whole bill came to 98700 pesos\n" + notice, "短句\nRead more", "短句\nRead more"]
    got = {r.row.doc_id: r.text for r in line_dedup.drop_repeated_lines(documents(list(enumerate(texts)))).collect()}
    assert got == {0: texts[0], 1: "The whole bill came to 98700 pesos", 2: texts[2], 3: texts[3]}


def test_mix_meets_targets(documents):
    rng = random.Random(5)
    rows = [(i, sentence(rng, rng.randint(0, 30)), "en", rng.choice(["a", "a", "a", "b", "c", None])) for i in range(900)]
    docs = documents(rows)
    report = mixing.mix_report(docs).collect()
    source = {r[0]: r[3] for r in rows}
    size, taken, target = Counter(), Counter(), {}
    for r in report:
        assert r.taken <= 3 * r.size
        size[source[r.id]] += r.size
        taken[source[r.id]] += r.taken
        target[source[r.id]] = r.target
    total, weight = sum(size.values()), {"a": 1, "b": 2, "c": 3, None: 1}
    limit = {s: 3 * n for s, n in size.items()}
    expected, open_sources = {}, set(size)
    while True:
        level = (total - sum(limit[s] for s in size if s not in open_sources)) / sum(weight[s] for s in open_sources)
        above = {s for s in open_sources if level * weight[s] > limit[s]}
        if not above:
            break
        open_sources -= above
    for s in size:
        expected[s] = level * weight[s] if s in open_sources else limit[s]
        assert abs(target[s] - expected[s]) < 1e-6 and abs(taken[s] - expected[s]) <= 30
    assert sorted(r.id for r in mixing.mix(docs).select("doc_id").toDF("id").collect()) == sorted(
        r.id for r in report for _ in range(r.taken // r.size if r.size else 0)) or any(r.size == 0 for r in report)
    assert mixing.mix_report(documents([])).count() == 0


def test_mix_repeats_nothing_more_than_three_times(documents):
    # The small source is wanted far beyond three times its size; some of its documents are empty.
    small = [(i, "" if i % 2 else "one two", "en", "b") for i in range(40)]
    large = [(100 + i, "word " * 50, "en", "a") for i in range(40)]
    taken = Counter(r.doc_id for r in mixing.mix(documents(small + large)).collect())
    assert {taken[i] for i in range(40)} == {3}


def test_codec_equals_the_tokenizers_library(spark, vocabulary):
    rng = random.Random(6)
    pool = "ab  \n\t'stllé漢\U0001f642 123\u00a0́."
    texts = ["".join(rng.choices(pool, k=rng.randint(0, 50))) for _ in range(300)]
    texts += ["<|endoftext|>x <|endoftext|>", "a" * 3000, " " * 3000, "", None, "don't WE'LL"]
    encode, decode, _ = bpe.codec_functions(spark, vocabulary)
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    rows = table.select("i", encode("text").alias("ids")).select("i", "ids", decode("ids").alias("back")).collect()
    reference = Tokenizer.from_file(vocabulary)
    for r in rows:
        text = texts[r.i] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == reference.encode(text, add_special_tokens=False).ids
        assert r.back == text


def test_license_notices(documents):
    rows = [(1, "Licensed under CC BY 4.0. All rights reserved."), (2, "cc\nby the GENERAL-public  license"), (3, None),
            (4, ""), (5, "It is all right, said the reserved clerk."), (6, "Foo.\nReleased under the MIT license.")]
    got = {r.id: r for r in license_scan.scan_licenses(documents(rows)).collect()}
    assert (got[1].n_words, got[1].n_base, got[1].first_word, got[1].last_word) == (9, 2, 2, 6)
    assert got[1].base_labels == "cc-by,reserved"
    assert got[2].base_labels == "cc-by,gpl" and got[2].n_base == 2
    assert [got[i].labels for i in (3, 4, 5)] == ["", "", ""] and got[5].score == 0
    assert got[6].labels == "mit" and got[6].base_labels == "" and got[6].n_base == 0


def test_license_notices_wrapped_as_published(documents):
    bsd = ("Redistribution and use in source and binary forms, with or without\n"
           "modification, are permitted provided that the following conditions are met:")
    mpl = ("This Source Code Form is subject to the terms of the Mozilla Public\n"
           "License, v. 2.0. If a copy of the MPL was not distributed with this\nfile, You can obtain one.")
    apart = "Redistribution and use in source and binary forms\n \nwith or without modification are permitted"
    got = {r.id: r.labels for r in license_scan.scan_licenses(documents([(1, bsd), (2, mpl), (3, apart)])).collect()}
    assert got == {1: "bsd", 2: "mpl", 3: ""}


def test_license_labels_need_their_telling_word(documents):
    texts = ["Licensed under CC BY 4.0", "Licensed under the GNU General Public License version 2.0",
             "Released under the Apache license", "Released under the MIT license", "Licensed under CC BY-NC 4.0"]
    got = {r.id: r.labels for r in license_scan.scan_licenses(documents(list(enumerate(texts)))).collect()}
    assert got == {0: "cc-by", 1: "gpl", 2: "", 3: "mit", 4: "cc-by,cc-by-nc"}


ARTICLE = "".join(f"<p>{text}</p>" for text in (
    "The council agreed on a new water plan after long talks with the farmers of the valley.", "It was close.",
    "Work on the first canal begins in spring, and the town expects it to last for about two years."))


@pytest.mark.parametrize("wrapper", ["<div class='content-sidebar-wrap'>{}</div>", "<div class='layout has-sidebar'>{}</div>",
                                     "<form id='page'>{}</form>", "<div>{}</div>"])
def test_wrappers_with_telltale_names_keep_their_article(wrapper):
    comments = f"<div id='comments'>{'<p>I was there and have a lot to say about how all of it went.</p>' * 9}</div>"
    inside = f"<div class='post'>{ARTICLE}</div><div class='sidebar'><a>One</a> <a>Two</a></div>{comments}"
    page = f"<body><nav>Home</nav>{wrapper.format(inside)}<footer>End</footer></body>"
    assert html_extraction.main_text(page) == ARTICLE.replace("</p><p>", " ")[3:-4]


def test_unnamed_menus_are_told_by_their_ratio(monkeypatch):
    links = "".join(f"<div><a href='/{i}'>Topic {i}</a><a href='/m{i}'>more</a></div>" for i in range(12))
    page = f"<body><div>{links}</div><div>{ARTICLE}</div><div>{links}</div></body>"
    assert html_extraction.main_text(page) == ARTICLE.replace("</p><p>", " ")[3:-4]
    monkeypatch.setattr(html_extraction, "content_lines", lambda ratios: ratios > -1)
    assert "Topic" in html_extraction.main_text(page)


def test_copies_do_not_narrow_the_perplexity_band(documents):
    pick = random.Random(11)
    words = "river stone bread light house morning silver garden window table letter story friend market winter".split()
    prose = [" ".join(pick.choices(words, k=120)) for _ in range(41)]
    rows = [(i, prose[0]) for i in range(160)] + [(200 + i, text) for i, text in enumerate(prose[1:])]
    got = quality_rules.assess(documents(rows)).filter("not kept").collect()
    assert got == []


def test_main_text_leaves_out_what_surrounds_it():
    prose = "Some words of an article that go on for quite a while, as they do. " * 3
    page = (f"<html><head><title>t</title></head><body><nav><a>Home</a></nav><header>Site</header><div class='cookie-notice'>{prose}</div>"
            f"<article><h1>Head &amp; line</h1><p>{prose}<b>bo</b>ld<p>Short.<p>{prose}<form>Send {prose}</form>"
            f"<section id=comments><p>{prose}</section></article><aside>{prose}</aside><footer>&copy;</footer>")
    assert html_extraction.main_text(page) == f"Head & line {prose}bold Short. {prose.strip()}"
    assert html_extraction.main_text(None) == html_extraction.main_text("<nav>x</nav>") == ""
    plain = f"<div><a>x</a></div><div id=post><p>{prose}</p><p>Short.</p><p>{prose}</p></div><div><a>imprint</a></div>"
    assert html_extraction.main_text(plain) == f"{prose}Short. {prose.strip()}"


def test_one_edit_search_equals_edit_distance():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
            row = new
        return row[-1]

    rng, terms = random.Random(7), ("abcab", "bacbac", "aabbcc")
    lexicon = toxicity.Lexicon(terms)
    for _ in range(3000):
        word = "".join(rng.choices("abc", k=rng.randint(3, 8)))
        assert lexicon.near(word) == any(distance(word, t) <= 1 for t in terms)


def test_misspelled_beginnings_are_found():
    lexicon = toxicity.Lexicon(("zorkish*", "zorkishly", "grum*"))  # invented insults
    for word in ("zorkxshness", "zrkishness", "zoorkishness", "orkishes", "zorkishlu", "zorkixhly"):
        assert lexicon.kind(word) == (2 if word.startswith("zorkish") else 1), word
    assert lexicon.kind("zorkistler") == lexicon.kind("zxrkxshness") == lexicon.kind("grxmble") == 0


def test_learned_beginnings_keep_their_words(spark):
    words = [f"zorkish{end}" for end in "abcdefghij"]  # invented insults
    rows = [(" ".join(words), 1)] * 5 + [("plain words only", 0)] * 5
    terms = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    assert any(t.endswith("*") for t in terms) and set(words) <= set(terms)


def test_toxicity_on_held_out_rows(spark, documents):
    rng = random.Random(8)
    bad = ["zorkish", "grumblat", "vilefang"]  # invented insults
    rows, labels = [], []
    for i in range(400):
        words = sentence(rng, 40).split()
        if i % 4 == 0:
            for _ in range(3):
                words[rng.randrange(40)] = rng.choice(bad)
        rows.append((i, " ".join(words)))
        if i < 300:
            labels.append((i, int(i % 4 == 0)))
    scores = {r.id: r.score for r in toxicity.score_toxicity(
        documents(rows + [(999, None)]), spark.createDataFrame(labels, "doc_id long, toxic int")).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400))
    assert scores[999] < 0.5


def test_lines_with_one_changed_word_are_dropped_at_every_length(documents):
    rng = random.Random(9)
    rows = []
    for i in range(0, 240, 2):
        words = sentence(rng, (10, 20, 50, 100)[i // 2 % 4], "abcdefghijklmnopqrst").split()
        at = rng.randrange(len(words))
        changed = words[:at] + [words[at][:-2] + "zz"] + words[at + 1:]
        rows += [(i, " ".join(words)), (i + 1, " ".join(changed))]
    got = {r.row.doc_id: r.n_dropped for r in line_dedup.drop_repeated_lines(documents(rows)).collect()}
    assert got == {i: i % 2 for i in range(240)}


def test_similar_lines_among_many_that_begin_alike_are_found(documents):
    # Made up: 200 notices with one long beginning and own ends, each with a copy in which one letter of the end differs.
    rng = random.Random(3)

    def words(n):
        return " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(n))

    beginning, rows = words(22), []
    for i in range(200):
        end = words(9)
        at = rng.choice([k for k, letter in enumerate(end) if letter != " "])
        rows += [(2 * i, f"{beginning} {end}"), (2 * i + 1, f"{beginning} {end[:at]}{'q' if end[at] != 'q' else 'z'}{end[at + 1:]}")]
    got = {r.row.doc_id: r.n_dropped for r in line_dedup.drop_repeated_lines(documents(rows)).collect()}
    assert got == {i: i % 2 for i in range(400)}


def test_edited_lines_that_share_a_sentence_with_many_others_are_found(documents):
    # Lines made up for the test: all hold one common sentence, and every second one is the line before with 9% of its letters changed.
    rng = random.Random(12)
    word = lambda: "".join(rng.choices("abcdefghijklmnoprstuvwxyz", k=rng.randint(2, 9)))
    common, rows = " ".join(word() for _ in range(8)), []
    for i in range(300):
        own = [word() for _ in range(rng.randint(16, 50))]
        at = rng.randrange(len(own))
        line = " ".join([*own[:at], common, *own[at:]])
        edited = list(line)
        for place in rng.sample([p for p, letter in enumerate(line) if letter != " "], len(line) * 9 // 100):
            edited[place] = rng.choice("abcdefghijklmnoprstuvwxyz")
        rows += [(2 * i, line), (2 * i + 1, "".join(edited))]
    got = {r.row.doc_id: r.n_dropped for r in line_dedup.drop_repeated_lines(documents(rows)).collect()}
    assert not any(got[2 * i] for i in range(300))
    assert sum(got[2 * i + 1] for i in range(300)) >= 290


def test_few_edits_equals_edit_distance(spark):
    # Made-up texts: each pair has its own number of letters changed, left out or put in, about the limit of a tenth.
    rng = random.Random(21)

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    pairs = []
    for i in range(120):
        a = sentence(rng, rng.choice((6, 20, 45)), "abcdefghinorst")
        b = list(a)
        for _ in range(len(a) * rng.randint(0, 14) // 100):
            at = rng.randrange(len(b))
            b[at:at + 1] = rng.choice(([], ["x"], [b[at], "y"]))
        pairs.append((a, "".join(b)))
    got = spark.createDataFrame(pairs, "a string, b string").selectExpr("a", "b", f"{line_dedup._few_edits('a', 'b')} AS few").collect()
    assert len({r.few for r in got}) == 2
    assert all(r.few == (distance(r.a, r.b) <= max(len(r.a), len(r.b)) // 10) for r in got)


def test_workers_get_long_texts_in_portions(spark):
    def sizes(batches):
        for batch in batches:
            yield pd.DataFrame({"size": [int(batch["text"].str.len().sum())]})

    texts = spark.range(64, numPartitions=1).selectExpr("repeat('a', 10000) AS text")
    got = [r.size for r in stored(texts.mapInPandas(sizes, "size long"), "portions", 100_000).collect()]
    assert sum(got) == 640_000 and max(got) <= 110_000


def test_all_similar_lines_of_a_crowded_bucket_are_compared(spark):
    # Lines made up for the test: 30 of one size share a run, and each pair (2i, 2i + 1) has nearly the same letters.
    contents = [(7, 100 + i, 200, 1, 30) for i in range(30)]
    members = spark.createDataFrame(contents, "bucket long, content long, size int, place int, n long")
    lines = spark.createDataFrame([(100 + i, [i // 2 * 30 + i % 2] + [0] * 31) for i in range(30)], "content long, counts array<smallint>")
    groups = spark.createDataFrame([(103, 102)], "content long, component long")
    got = {(r.a, r.b) for r in line_dedup._remaining_pairs(members, groups, lines).collect()}
    assert got >= {(100 + i, 101 + i) for i in range(4, 30, 2)} | {(100, 101)}
    assert (102, 103) not in got and (100, 129) not in got


def test_quick_looks_at_two_texts_agree_with_their_edit_distance():
    # Made-up texts with letters changed, left out or put in, from few to more than a tenth.
    rng = random.Random(5)
    pairs = []
    for i in range(150):
        a = sentence(rng, rng.choice((25, 60, 120)), "abcdefghinorst")
        b = list(a)
        for _ in range(len(a) * rng.randint(0, 14) // 100):
            at = rng.randrange(len(b))
            b[at:at + 1] = rng.choice(([], ["x"], [b[at], "y"]))
        pairs.append((a, "".join(b)))
    columns = pd.DataFrame(pairs)
    row_by_row = []
    for a, b in pairs:
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        row_by_row.append(row[-1])
    assert [line_dedup.edit_distance(a, b) for a, b in pairs] == row_by_row
    few = [distance <= max(map(len, pair)) // 10 for distance, pair in zip(row_by_row, pairs)]
    assert len(set(few)) == 2
    assert all(got is None or got == true for got, true in zip(line_dedup.compare_texts(columns[0], columns[1]), few))
