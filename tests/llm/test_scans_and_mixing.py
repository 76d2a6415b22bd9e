"""Licence, secret and personal-data scans, fingerprints and mixing on made-up texts."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import functions as F

from termselect.llm.automaton import FormatAutomaton
from termselect.llm.fingerprint import PIECE, _cells, likeness, paragraph_digests
from termselect.llm.licence_texts import BSD_DISCLAIMER, BSD_TERMS, BSD_THIRD_TERM, GPL2_NOTICE, GPL3_NOTICE, MIT_TEXT
from termselect.llm.licences import licence_matches
from termselect.llm.mixing import mix_sources, take_copies
from termselect.llm.personal_data import IP, KINDS, find_personal_data, sanitise, spans
from termselect.llm.secret_scan import find_secrets


def test_licences(spark):
    texts = ["Copyright 2020\n\n" + MIT_TEXT.replace("software", "program") + "\n\nMore.", "It rained.\nLicensed under CC BY-NC 4.0.", "A licence to sing.", "", None]
    found = spark.createDataFrame([(t,) for t in texts], "text string").select(licence_matches(F.col("text"))["licence"].alias("l")).collect()
    assert [set(r["l"]) for r in found] == [{"MIT"}, {"CC-BY-NC-4.0"}, set(), set(), set()]


def test_licences_across_lines_and_inside_them(spark):
    breaks = lambda text, *starts: re.sub("(" + "|".join(starts) + ")", r"\n\n\1", text)
    texts = {
        "Copyright 2020 Ann\n\n" + breaks(MIT_TEXT, "The above", "THE SOFTWARE IS") + "\n": {"MIT"},
        "# Tool\n\n" + breaks(GPL3_NOTICE, "This program is distributed") + "\n\nIt rained.": {"GPL-3.0"},
        breaks(GPL2_NOTICE, "This program is distributed"): {"GPL-2.0"},
        breaks(BSD_TERMS + BSD_DISCLAIMER, "1\\.", "2\\.", "THIS"): {"BSD-2-Clause"},
        breaks(BSD_TERMS + BSD_THIRD_TERM + BSD_DISCLAIMER, "1\\.", "2\\.", "3\\.", "THIS"): {"BSD-3-Clause"},
        "The GNU General Public License is the GNU General Public License. " * 3 + GPL3_NOTICE: {"GPL-3.0"},
        "Copyright 2020 Ann. Released under the MIT License.": {"MIT"},
        "Ann's photos. Licensed under CC BY 4.0. Tom's are not.\nLicensed under CC BY-SA 4.0.": {"CC-BY-4.0", "CC-BY-SA-4.0"},
        "Licensed under CC BY 3.0, and the software is provided to any person.": set(),
    }
    found = spark.createDataFrame([(t,) for t in texts], "text string").select("text", licence_matches(F.col("text"))["licence"].alias("l")).collect()
    assert {r["text"]: set(r["l"]) for r in found} == texts


def test_licences_that_differ_by_a_word(spark):
    texts = {
        GPL3_NOTICE.replace("General", "Affero General"): ["AGPL-3.0"],
        "Licensed under CC BY-NC-SA 4.0.": ["CC-BY-NC-SA-4.0"],
        "Licensed under CC BY-NC-SA 3.0.": [],
        "Licensed under CC BY-ND 4.0.": ["CC-BY-ND-4.0"],
        "This project is licensed under the Apache License 2.0.": ["Apache-2.0"],
        "Licensed under the Apache License, Version 1.1.": [],
        "This project is not licensed under the MIT License.": [],
        "It is not licensed under the Apache License, Version 2.0.": [],
    }
    found = spark.createDataFrame([(t,) for t in texts], "text string").select("text", licence_matches(F.col("text"))["licence"].alias("l")).collect()
    assert {r["text"]: r["l"] for r in found} == texts


def test_likeness_is_the_shared_part_of_paragraphs(spark):
    rng = random.Random(2)
    line = lambda: " ".join(rng.choice(string.ascii_lowercase) * 3 for _ in range(8))
    rows = [("", ""), ("a", ""), ("same\ntext", "same\ntext")]
    for n in (3, 20, 200):
        base = [line() for _ in range(n)]
        rows += [("\n".join(base), "\n".join(b if rng.random() < keep else line() for b in base)) for keep in (0.0, 0.5, 0.95)]
    docs = spark.createDataFrame(rows, "a string, b string").select("a", "b", paragraph_digests(F.col("a")).alias("x"), paragraph_digests(F.col("b")).alias("y"))
    for r in docs.withColumn("near", likeness(F.col("x"), F.col("y"), _cells(F.col("x")), _cells(F.col("y")))).collect():
        a, b = set(re.findall(PIECE, r["a"])), set(re.findall(PIECE, r["b"]))
        assert abs(r["near"] - (len(a & b) / len(a | b) if a | b else 1.0)) < 1e-9


def test_automata_tell_held_out_credentials_from_other_strings():
    rng = random.Random(3)
    # Made-up credentials of one format.
    make = lambda: "key_" + "".join(rng.choice(string.digits + "abcdef") for _ in range(24))
    learned = FormatAutomaton([make() for _ in range(400)])
    held = [learned.score(make()) for _ in range(200)]
    others = [learned.score("".join(rng.choice(string.ascii_letters + string.digits) for _ in range(28))) for _ in range(200)]
    assert min(held) > max(others)


def test_secrets(spark):
    rng = random.Random(8)
    value = lambda: "".join(rng.choice(string.ascii_uppercase + string.digits) for _ in range(20))
    # Made-up credentials: labelled ones, and one that only its format gives away.
    rows = [(i, f'note password = "{value()}" end') for i in range(200)] + [(900, "see " + value() + " there"), (901, "nothing in reference-2020-for-you here"), (902, None), (903, "")]
    found = {r["doc_id"]: [s["kind"] for s in r["spans"]] for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(found[i] == ["assign"] for i in range(200))
    assert found[900] == ["format"] and found[901] == found[902] == found[903] == []


def test_personal_data(spark):
    # Made-up addresses and numbers.
    rows = [
        (0, "a@b.c_d@e.f x@y"), (1, "1.2.3.4.5.6.7.8 999.1.1.1"), (2, "é🎉 +49 (0)30 1234-567. 4111 1111 1111 1111"),
        (3, "4111 1111 1111 1112"), (8, "call +49 (0)30 1234-567 now"), (4, "a" * 20000 + "@"), (5, "1 " * 5000), (6, None), (7, ""),
    ]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).select("row.doc_id", "found").collect()
    spans = {r["doc_id"]: [(k, s["start"], s["end"]) for k in KINDS for s in r["found"][k]] for r in found}
    assert spans[0] == [("email", 0, 5), ("email", 5, 11)]
    assert spans[1] == [("ip", 0, 7), ("ip", 8, 15)]
    # The phone pattern runs on into the card number and has too many digits.
    assert spans[2] == [("card", 23, 42)] and spans[8] == [("phone", 5, 23)]
    assert not any(spans[i] for i in range(3, 8))


def test_terms_beside_an_address_are_generalised(spark):
    rows = [(i, f"Contact Zamorra at jo@x.example about item {'abcdef'[i]} now") for i in range(6)]
    rows += [(100 + i, f"Contact others about item {i} now") for i in range(400)]
    clean = {r["doc_id"]: r["text"] for r in sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert clean[0] == "Contact [TERM] at [EMAIL] about item a now"
    assert clean[105] == rows[11][1]


def test_a_name_in_two_lines_is_revealing_and_in_copies_of_one_is_not(spark):
    # Made-up names and addresses.
    rows = [(0, "Ask Ixil Quorra at q@x.example"), (1, "Quorra answers mail to q@x.example today")]
    rows += [(10 + i, "Vimbo wrote from v@x.example") for i in range(5)]
    rows += [(100 + i, f"Ask at item {i}: answers and mail from today, wrote to") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: [s["value"] for s in r["terms"]] for r in find_personal_data(docs).select("row.doc_id", "terms").collect()}
    assert {i: terms for i, terms in found.items() if terms} == {0: ["Quorra"], 1: ["Quorra"]}
    assert find_personal_data(docs.limit(0)).count() == 0


def test_positions_of_many_matches(spark):
    for n in (127, 128, 129, 3000):
        text = spark.createDataFrame([("é 1.2.3.4 " * n,)], "text string")
        found = text.select(spans(F.col("text"), IP).alias("s")).first()["s"]
        assert [(s["start"], s["end"]) for s in found] == [(10 * i + 2, 10 * i + 9) for i in range(n)]


def test_mixing_meets_targets(spark):
    rng = random.Random(9)
    rows = [(i, "w " * rng.randrange(1, 200), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(900)] + [(1000, None, "a"), (1001, "", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs).collect()
    total = sum(r["size"] for r in mixed)
    assert len(mixed) == len(rows) and all(0 <= r["copies"] <= 2 for r in mixed)
    taken = {}
    for r in mixed:
        taken[r["source_size"], r["target"]] = taken.get((r["source_size"], r["target"]), 0) + r["copies"] * r["size"]
    assert abs(sum(target for _, target in taken) - 1.5 * total) < 1e-3
    for (size, target), words in taken.items():
        assert target <= 2 * size + 1e-6 and abs(words - target) <= max(20, 0.01 * target)
    again = mix_sources(docs.repartition(7)).collect()
    assert sorted((r["doc_id"], r["copies"]) for r in again) == sorted((r["doc_id"], r["copies"]) for r in mixed)
    assert take_copies(docs).count() == sum(r["copies"] for r in mixed)
