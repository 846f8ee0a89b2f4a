"""Licences by their own sentences, headers and short forms."""

from __future__ import annotations

import re

from claimlens.llm import license_scan

#: Texts as they stand in files, with the labels that they get.
TEXTS = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including": "mit",
    "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that": "bsd",
    " * Neither the name of the copyright holder nor the names of its\n * contributors may be used to endorse or promote products derived from\n * this software without specific prior written permission.": "bsd-3-clause",
    "Licensed under GPLv3": "gpl-3.0",
    "Released under the GPL, version 2": "gpl-2.0",
    "Licensed under the Apache License": "apache",
    "LGPL 2.1": "lgpl-2.1",
    "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or": "gpl,gpl-2.0",
    "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.": "apache-2.0",
    "This is free and unencumbered software released into the public domain.": "unlicense",
    "CC BY-SA 4.0": "cc-by,cc-by-sa-4.0",
    "The Apache 2 helicopters landed": "",
    "We hereby grant a wish, free of charge": "",
}


def _longest(pattern: str) -> str:
    """A text that the pattern matches, with all its optional parts."""
    while m := re.search(r"\(\?:([^()]*)\)\??", pattern):
        pattern = pattern[: m.start()] + max(m[1].split("|"), key=len) + pattern[m.end() :]
    return max(pattern.split("|"), key=len).replace("?", "")


def test_texts_as_they_stand_in_files(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    assert [r["labels"] for r in license_scan.scan_licenses(docs).orderBy("doc_id").collect()] == list(TEXTS.values())


def test_each_sentence_and_short_form_gives_its_label(spark):
    rules = license_scan.TEXTS + license_scan.SHORT_FORMS
    docs = spark.createDataFrame([(i, f"So {_longest(r[2])} ends") for i, r in enumerate(rules)], "doc_id long, text string")
    found = {r["doc_id"]: r["labels"].split(",") for r in license_scan.scan_licenses(docs).collect()}
    assert [(r, found[i]) for i, r in enumerate(rules) if r[0] not in found[i]] == []
