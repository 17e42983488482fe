"""License notices against a plain scan for phrases, and notices with changed words."""
import random
import re

from strata.llm.license_scan import PHRASES, licensed_documents, license_spans, words_of

PLAIN = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}


def plain_places(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), sorted((i, label) for label, phrase in PLAIN.items() for i in range(len(words))
                              if words[i:i + len(phrase.split())] == phrase.split())


def test_phrases_match_a_plain_scan(documents, odd_rows):
    rng = random.Random(3)
    pieces = ["MIT", "License", "license,", "\nApache", "General", "Public", "É", "mit-license", "x\x7fy", "GNU", "ЖЖ"]
    texts = [" ".join(rng.choice(pieces) for _ in range(rng.randint(0, 60))) for _ in range(80)]
    rows = odd_rows + [(100 + i, t) for i, t in enumerate(texts)]
    found = sorted(license_spans(documents(rows), PHRASES).collect(), key=str)
    expected = sorted((r[0], *plain_places(r[1])) for r in rows if r[0] is not None)
    assert sorted((r.doc_id, r.n_words, [(s.start, s.label) for s in r.spans]) for r in found if r.doc_id is not None) == expected
    assert len(found) == len(rows)


def labels(documents, *texts):
    found = license_spans(documents([*enumerate(texts)])).collect()
    return [sorted({s.label for s in r.spans if not s.phrase}) for r in sorted(found, key=lambda r: r.doc_id)]


def test_notices_bear_changes_only_when_long(documents):
    long = ("Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met")
    assert labels(documents, long, long.replace("forms", "forms of it"), long.replace("source and", "source or"),
                  long[:60], "Licensed under CC BY-NC 4.0.", "licensed under CC-BY 4.0", "licensed under CC 4.0",
                  "# Released under\n# the MIT License") == [
        ["bsd"], ["bsd"], ["bsd"], [], ["cc-by-nc"], ["cc-by"], [], ["mit"]]


def test_spans_name_the_words_of_the_notice(documents):
    text = "one two Licensed under the Apache License, Version 2.0 three"
    spans = license_spans(documents([(1, text)])).first().spans
    assert [words_of(text.encode())[s.start:s.end] for s in spans if not s.phrase] == [b"licensed under the apache license version 2 0".split()]


def test_empty_table_and_clashing_columns(documents, spark):
    assert license_spans(documents([])).collect() == []
    wide = documents([(1, "MIT license")]).selectExpr("*", "1 AS check", "2 AS run", "3 AS spans", "4 AS template")
    assert [len(r.spans) for r in license_spans(wide).collect()] == [1]


def test_document_report(documents, spark, tmp_path):
    documents([(1, "the MIT License. Apache license"), (2, None)]).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(map(tuple, licensed_documents(spark, str(tmp_path)).collect())) == [
        (1, 5, 2, 1, 3, "apache,mit", "apache,mit", 1.0), (2, 0, 0, None, None, "", "", 0.0)]
