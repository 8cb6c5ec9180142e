import random
import re

from paylens.llm.licenses import NAMES, NOTICES, Notice, find_licenses, license_labels, scan


def plain_places(text, phrase):
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    wanted = phrase.encode().split()
    return len(words), [i for i in range(len(words)) if words[i : i + len(wanted)] == wanted]


def test_names_stand_where_plain_search_finds_them():
    for text in ("", "MIT license", "the mit  license, mit-license; limit license mit licenses mit license", "éMIT license", "Apache\nLicense apache license"):
        n_words, spans = scan(text.encode(), NAMES)
        for notice in NAMES:
            assert (n_words, [s["first_word"] for s in spans if s["label"] == notice.label]) == plain_places(text, notice.phrase)


def test_errors_up_to_the_bound_are_found_and_no_more():
    notice = Notice("mit", "released under the mit license", 3)
    say = lambda text: [(s["first_word"], s["last_word"], s["edits"], s["found"]) for s in scan(text.encode(), [notice])[1]]
    # Misspelt on purpose.
    assert say("It is relased undr the MIT licence now") == [(2, 6, 3, "relased undr the mit licence")]
    assert say("released under the mit license released under the mit license") == [(0, 4, 0, notice.phrase), (5, 9, 0, notice.phrase)]
    assert say("It is relsed undr teh MIT licence now") == []
    assert say("released under the limits") == []


def test_no_notice_is_taken_for_another_license():
    labels = lambda text: {s["label"] for s in scan(text.encode(), NAMES + NOTICES)[1]}
    names = ("BSD", "GPL", "new", "ISC", "zlib", "X11", "Eclipse public", "Boost software", "WTFPL", "artistic", "affero")
    for say in ("released under the {} license", "licensed under the {} license", "under the terms of the {} license", "subject to the terms of the {} license"):
        for name in names:
            assert labels(say.format(name)) == set(), (say, name)
    assert labels("GNU Affero General Public License v3") == {"gpl"}  # by its base name alone
    assert labels("released under the MIT licens") == {"mit"} and labels("licenced under the apche license") == {"apache"}
    for notice in NOTICES:
        assert notice.label in labels(notice.phrase)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_errors_equal_a_plain_edit_distance():
    draw = random.Random(11)
    notice = Notice("mit", "under the mit license", 2, "mit")
    for _ in range(120):
        # Misspelt at random, for the test.
        said = list(notice.phrase)
        for _ in range(draw.randrange(5)):
            at = draw.randrange(len(said))
            said[at : at + draw.randrange(2)] = draw.choice(["", "x", "e"])
        words = ["it", "is", *"".join(said).split(), "now", "so"]
        spans = [(a, b, distance(" ".join(words[a:b]), notice.phrase)) for a in range(len(words)) for b in range(a + 1, len(words) + 1) if "mit" in words[a:b]]
        near = [s for s in spans if s[2] <= notice.edits]
        found = [(s["first_word"], s["last_word"] + 1, s["edits"]) for s in scan(" ".join(words).encode(), [notice])[1]]
        assert bool(found) == bool(near) and set(found) <= set(near), (words, found, near)


def test_rows_with_nulls_and_long_texts(spark):
    rows = [(1, None, "x"), (2, "", "x"), (None, "mit license", "x"), (3, "word " * 60_000 + "Apache License", "x"), (3, "mit license", "x")]
    found = find_licenses(spark.createDataFrame(rows, "doc_id long, text string, spans string")).collect()
    assert sorted(((r.doc_id, r.n_words, len(r.spans)) for r in found), key=str) == [(1, 0, 0), (2, 0, 0), (3, 2, 1), (3, 60_002, 1), (None, 2, 1)]


def test_sample_corpus(spark, data_dir):
    texts = dict(map(tuple, spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text").collect()))
    found = license_labels(spark, f"{data_dir}/sf0.01").collect()
    assert sorted(r.doc_id for r in found) == sorted(texts)
    for r in found:
        at = {n.label: plain_places(texts[r.doc_id], n.phrase) for n in NAMES}
        starts = [i for _, places in at.values() for i in places]
        assert (r.n_words, r.n_base) == (at["mit"][0], len(starts))
        assert (r.first_word, r.last_word) == ((min(starts), max(starts)) if starts else (None, None))
        assert r.base_labels == ",".join(sorted(label for label, (_, places) in at.items() if places))
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert any(r.n_base for r in found) and any(not r.labels for r in found)
