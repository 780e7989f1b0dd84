"""Licence notices in short texts."""

from __future__ import annotations

from linkrank.llm import licenses


def labels(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licenses.find_licenses(docs, licenses.order_notices(docs)).collect()
    return [r.license_labels for r in sorted(found, key=lambda r: r.doc_id)]


def test_wrapped_notices(spark):
    assert labels(spark, [
        "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided",
        "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL",
        "Released under\nthe MIT\nLicense", "", None]) == [["bsd"], ["mpl-2.0"], ["mit"], [], []]


def test_like_notices_are_told_apart(spark):
    far = " and so on, with many other words between them, "
    assert labels(spark, [
        "Released under the Apache License", "Licensed under CC BY 4.0",
        "Licensed under the Mozilla Public License, Version 2.0",
        far.join(["It was released", "under", "the bridge", "near MIT", "with a license"]),
        "Licensed under the Apache License, Version 2.0", "Licensed under CC BY-NC 4.0", "Licensed under the MIT License",
    ]) == [[], ["cc-by"], [], [], ["apache-2.0"], ["cc-by", "cc-by-nc"], ["mit"]]
