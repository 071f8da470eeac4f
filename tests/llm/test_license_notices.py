"""A licence in several shapes; its wording is made up after common ones."""

from __future__ import annotations

import textwrap

from metrotally.llm import licenses

BODY = (
    "Permission is hereby granted to any person. Each contributor grants a perpetual copyright license to reproduce, prepare "
    "derivative works of, and distribute the work. (c) You must keep this copyright notice in all copies. The work comes as it is.")


def test_licenses_match_at_any_width_and_on_one_line(spark):
    notices = ["", "Copyright (c) 2020 The Regents of the University of Nowhere. All rights reserved. ", "Copyright 1999-2004 A. Nobody "]
    texts = [textwrap.fill(notice + BODY, width) for notice in notices for width in (20, 34, 60, 79, 10_000)]
    texts += [notices[1] + "\n" + notices[2] + "\n\n" + textwrap.fill(BODY, 50)]
    others = [BODY.replace("copyright license", "license"), notices[1] + BODY[40:], notices[1]]
    docs = spark.createDataFrame(enumerate(texts + others), "doc_id long, text string")
    for known in (BODY, notices[1] + "\n" + textwrap.fill(BODY, 70), notices[2] + BODY):
        found = licenses.find_licenses(docs, spark.createDataFrame([(1, known)], "license_id long, text string")).collect()
        matched = {r.doc_id for r in found if r.license_id == 1}
        if known.startswith(notices[2]):  # its name runs into the licence, so its first words can count as part of the name
            matched.discard(len(texts) + 1)
        assert matched == set(range(len(texts)))
        assert len(found) == len(texts + others)


def test_names_of_any_length_end_where_a_licence_begins(spark):
    name = "The Board of the United Makers and Menders of Clocks Bells and Small Wheels Ltd"
    known = "Maker Licence\n\nCopyright (c) 2001 Nobody\n\n" + BODY
    titled = [f"Maker License\nCopyright (c) 2019 {name}\nCopyright 2020 B. Nobody\n", f"MAKER LICENCE (c) 2020 {name} "]
    texts = [t + BODY for t in titled] + [known + "\n(c) 2020 Somebody else"]
    others = [titled[0] + BODY.split(" ", 8)[8], BODY, known + " Copyright 2020 " + "word " * 60, titled[0] + "word " * 60 + BODY]
    docs = spark.createDataFrame(enumerate(texts + others), "doc_id long, text string")
    found = licenses.find_licenses(docs, spark.createDataFrame([(7, known), (9, known)], "license_id long, text string")).collect()
    assert {r.doc_id: r.license_id for r in found} == {i: 7 if i < len(texts) else None for i in range(len(texts + others))}
