"""Find licence notices by ordered rules.

Three phrases are always reported. Beyond them, every licence has rules for the
ways in which texts refer to it: a machine-readable tag, a grant, an address, its
title. Sentences of the licences themselves, usual file headers and short forms such
as GPLv3 have rules of their own. A rule's pattern is tried only on texts that hold one of its keywords. Where
detections overlap, one that lies within another of the same or higher priority
is dropped, so "GNU Lesser General Public License" isn't also the GPL.

Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.flat import checkpointed

#: What is no letter or digit; accented letters and other scripts count as letters.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: label, keywords, name and address of each licence, the last two as patterns over words in lower case; whatever the name matches holds one of the keywords
LICENSES = (
    ("mit", "mit expat", "(?:mit|expat|mit x11)", "opensource org licenses mit"),
    ("apache-1.1", "apache", "apache(?: software)? license(?: version)? 1 1", "apache org licenses license 1 1"),
    ("apache-2.0", "apache", "apache(?: software)?(?: license)?(?: version)?(?: v?2(?: 0)?)", "apache org licenses license 2 0"),
    ("bsd-2-clause", "bsd freebsd", "(?:simplified bsd|freebsd|bsd 2 clause|2 clause bsd)", "opensource org licenses bsd 2 clause"),
    ("bsd-3-clause", "bsd", "(?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd)", "opensource org licenses bsd 3 clause"),
    ("bsd-4-clause", "bsd", "(?:original bsd|old bsd|bsd 4 clause|4 clause bsd)", "spdx org licenses bsd 4 clause"),
    ("bsd", "bsd berkeley", "(?:bsd|berkeley software distribution)", "opensource org licenses bsd license"),
    ("0bsd", "0bsd zero", "(?:0bsd|zero clause bsd)", "opensource org licenses 0bsd"),
    ("isc", "isc consortium", "(?:isc|internet systems consortium)", "opensource org licenses isc"),
    ("gpl-1.0", "gnu", "gnu (?:gpl|general public license)(?: version| v)? ?1(?: 0)?", "gnu org licenses old licenses gpl 1 0"),
    ("gpl-2.0", "gnu", "gnu (?:gpl|general public license)(?: version| v)? ?2(?: 0)?", "gnu org licenses(?: old licenses)? gpl 2 0"),
    ("gpl-3.0", "gnu", "gnu (?:gpl|general public license)(?: version| v)? ?3(?: 0)?", "gnu org licenses gpl 3 0"),
    ("gpl", "gnu", "gnu (?:gpl|general public license)", "gnu org licenses gpl"),
    ("lgpl-2.0", "gnu", "gnu (?:lgpl|library general public license)(?: version| v)? ?2(?: 0)?", "gnu org licenses old licenses lgpl 2 0"),
    ("lgpl-2.1", "gnu", "gnu (?:lgpl|lesser general public license)(?: version| v)? ?2 1", "gnu org licenses(?: old licenses)? lgpl 2 1"),
    ("lgpl-3.0", "gnu", "gnu (?:lgpl|lesser general public license)(?: version| v)? ?3(?: 0)?", "gnu org licenses lgpl 3 0"),
    ("lgpl", "gnu", "gnu (?:lgpl|(?:lesser|library) general public license)", "gnu org licenses lgpl"),
    ("agpl-3.0", "affero", "(?:gnu )?affero general public license(?:(?: version| v)? ?3(?: 0)?)?", "gnu org licenses agpl(?: 3 0)?"),
    ("gfdl", "gnu", "gnu free documentation license(?:(?: version| v)? ?1 [123])?", "gnu org licenses fdl(?: 1 [123])?"),
    ("mpl-1.0", "mozilla", "mozilla public license(?: version| v)? ?1 0", "mozilla org mpl 1 0"),
    ("mpl-1.1", "mozilla", "mozilla public license(?: version| v)? ?1 1", "mozilla org mpl 1 1"),
    ("mpl-2.0", "mozilla", "mozilla public license(?:(?: version| v)? ?2 0)?", "mozilla org mpl 2 0"),
    ("epl-1.0", "eclipse", "eclipse public license(?: version| v)? ?1 0", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse public license(?:(?: version| v)? ?2 0)?", "eclipse org legal epl(?: 2 0| v20)"),
    ("edl-1.0", "eclipse", "eclipse distribution license(?:(?: version| v)? ?1 0)?", "eclipse org org documents edl v10"),
    ("cddl-1.0", "distribution", "common development and distribution license(?:(?: version| v)? ?1 0)?", "opensource org licenses cddl 1 0"),
    ("cpl-1.0", "common", "common public license(?:(?: version| v)? ?1 0)?", "opensource org licenses cpl 1 0"),
    ("cc0-1.0", "cc0", "(?:creative commons )?cc0(?: 1 0)?(?: universal)?", "creativecommons org publicdomain zero 1 0"),
    ("cc-by-2.0", "creative", "creative commons attribution 2 0", "creativecommons org licenses by 2 0"),
    ("cc-by-2.5", "creative", "creative commons attribution 2 5", "creativecommons org licenses by 2 5"),
    ("cc-by-3.0", "creative", "creative commons attribution 3 0", "creativecommons org licenses by 3 0"),
    ("cc-by-4.0", "creative", "creative commons attribution 4 0", "creativecommons org licenses by 4 0"),
    ("cc-by-sa-3.0", "creative", "creative commons attribution share ?alike 3 0", "creativecommons org licenses by sa 3 0"),
    ("cc-by-sa-4.0", "creative", "creative commons attribution share ?alike 4 0", "creativecommons org licenses by sa 4 0"),
    ("cc-by-nd-4.0", "creative", "creative commons attribution no ?deriv(?:ative)?s 4 0", "creativecommons org licenses by nd 4 0"),
    ("cc-by-nc-3.0", "creative", "creative commons attribution non ?commercial 3 0", "creativecommons org licenses by nc 3 0"),
    ("cc-by-nc-4.0", "creative", "creative commons attribution non ?commercial 4 0", "creativecommons org licenses by nc 4 0"),
    ("cc-by-nc-sa-4.0", "creative", "creative commons attribution non ?commercial share ?alike 4 0", "creativecommons org licenses by nc sa 4 0"),
    ("cc-by-nc-nd-4.0", "creative", "creative commons attribution non ?commercial no ?deriv(?:ative)?s 4 0", "creativecommons org licenses by nc nd 4 0"),
    ("cc-by-sa", "creative", "creative commons attribution share ?alike", "creativecommons org licenses by sa"),
    ("cc-by-nc", "creative", "creative commons attribution non ?commercial", "creativecommons org licenses by nc"),
    ("cc-by", "creative", "creative commons attribution", "creativecommons org licenses by"),
    ("unlicense", "unlicense", "unlicense", "unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl", "wtfpl net"),
    ("zlib", "zlib", "zlib(?: libpng)?", "opensource org licenses zlib"),
    ("libpng", "libpng", "libpng", "libpng org pub png src libpng license"),
    ("bsl-1.0", "boost", "boost software license(?:(?: version| v)? ?1 0)?", "boost org license 1 0"),
    ("busl-1.1", "business", "business source license(?: 1 1)?", "mariadb com bsl11"),
    ("sspl-1.0", "server", "server side public license(?:(?: version| v)? ?1)?", "mongodb com licensing server side public license"),
    ("elastic-2.0", "elastic", "elastic license(?: 2 0)?", "elastic co licensing elastic license"),
    ("artistic-1.0", "artistic", "artistic license 1 0", "opensource org licenses artistic 1 0"),
    ("artistic-2.0", "artistic", "artistic license(?: 2 0)?", "opensource org licenses artistic 2 0"),
    ("python-2.0", "python psf", "(?:python software foundation|psf) license(?:(?: version| v)? ?2)?", "python org psf license"),
    ("postgresql", "postgresql", "postgresql license", "opensource org licenses postgresql"),
    ("php-3.01", "php", "php license(?:(?: version| v)? ?3 01)?", "php net license 3 01"),
    ("ofl-1.1", "font", "(?:sil )?open font license(?:(?: version| v)? ?1 1)?", "scripts sil org ofl"),
    ("odbl-1.0", "database", "open (?:data commons open )?database license(?:(?: version| v)? ?1 0)?", "opendatacommons org licenses odbl 1 0"),
    ("odc-by-1.0", "commons", "open data commons attribution license(?:(?: version| v)? ?1 0)?", "opendatacommons org licenses by 1 0"),
    ("eupl-1.2", "european", "european union public licen[cs]e(?:(?: version| v)? ?1 2)?", "joinup ec europa eu software page eupl"),
    ("ms-pl", "microsoft", "microsoft public license", "opensource org licenses ms pl"),
    ("ms-rl", "microsoft", "microsoft reciprocal license", "opensource org licenses ms rl"),
    ("openssl", "openssl", "openssl license", "openssl org source license"),
    ("ruby", "ruby", "ruby license", "ruby lang org en about license txt"),
    ("vim", "vim", "vim license", "vim org license"),
    ("public-domain", "domain", "public domain", "creativecommons org (?:licenses publicdomain|publicdomain mark 1 0)"),
)
#: Names that need the word licence beside them to be one, where it isn't part of the name above
TITLES = {"apache-2.0": "apache(?: software)? license(?: version)? v?2(?: 0)?|apache(?: version)? v?2(?: 0)? licen[cs]e"}
#: label, keywords and pattern: sentences that stand in the licence itself or in the header it asks for
TEXTS = (
    ("mit", "hereby", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction"),
    ("mit", "substantial", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("x11", "advertising", "shall not be used in advertising or otherwise to promote the sale use or other dealings in this software without prior written authorization"),
    ("ncsa", "hereby", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal with the software without restriction"),
    ("isc", "hereby", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies"),
    ("0bsd", "hereby", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted the software is provided as is"),
    ("hpnd", "hereby", "permission to use copy modify and distribute this software and its documentation for any purpose(?: and)? without fee is hereby granted"),
    ("postgresql", "hereby", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("w3c", "royalty", "for any purpose and without fee or royalty is hereby granted"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-2-clause", "redistributions", "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution this software is provided by"),
    ("bsd-2-clause", "interpreted", "those of the authors and should not be interpreted as representing official policies"),
    ("bsd-3-clause", "endorse", "nor the names of(?: its)? contributors may be used to endorse or promote products derived from this software"),
    ("bsd-4-clause", "advertising", "all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    ("apache-1.1", "apache", "this product includes software developed by the apache software foundation http www apache org"),
    ("apache-2.0", "apache", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    ("apache-2.0", "irrevocable", "royalty free irrevocable copyright license to reproduce prepare derivative works of publicly display publicly perform sublicense and distribute the work"),
    ("apache-2.0", "prominent", "you must cause any modified files to carry prominent notices stating that you changed the files"),
    ("gpl-2.0", "foundation", "gnu general public license as published by the free software foundation (?:either )?version 2(?: 0)?(?: of the license)?"),
    ("gpl-2.0", "freedom", "the licenses for most software are designed to take away your freedom to share and change it by contrast the gnu general public license"),
    ("gpl-2.0", "gnu", "version 2(?: 0)? of the gnu (?:gpl|general public license)"),
    ("gpl-3.0", "foundation", "gnu general public license as published by the free software foundation (?:either )?version 3(?: 0)?(?: of the license)?"),
    ("gpl-3.0", "freedom", "the licenses for most software and other practical works are designed to take away your freedom to share and change the works"),
    ("gpl-3.0", "gnu", "version 3(?: 0)? of the gnu (?:gpl|general public license)"),
    ("lgpl-2.0", "foundation", "gnu library general public license as published by the free software foundation (?:either )?version 2(?: 0)?(?: of the license)?"),
    ("lgpl-2.1", "foundation", "gnu lesser general public license as published by the free software foundation (?:either )?version 2 1(?: of the license)?"),
    ("lgpl-2.1", "successor", "this is the first released version of the lesser gpl it also counts as the successor of the gnu library public license"),
    ("lgpl-3.0", "foundation", "gnu lesser general public license as published by the free software foundation (?:either )?version 3(?: 0)?(?: of the license)?"),
    ("lgpl-3.0", "incorporates", "this version of the gnu lesser general public license incorporates the terms and conditions of version 3 of the gnu general public license"),
    ("agpl-3.0", "foundation", "gnu affero general public license as published by the free software foundation (?:either )?version 3(?: 0)?(?: of the license)?"),
    ("agpl-3.0", "remotely", "must prominently offer all users interacting with it remotely through a computer network"),
    ("gfdl", "gnu", "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"),
    ("gfdl", "invariant", "with no invariant sections no front cover texts and no back cover texts"),
    ("mpl-1.1", "mozilla", "the contents of this file are subject to the mozilla public license version 1 1"),
    ("mpl-2.0", "mozilla", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file you can obtain one at"),
    ("epl-1.0", "eclipse", "accompanying materials are made available under the terms of the eclipse public license v ?1 0"),
    ("epl-2.0", "eclipse", "accompanying materials are made available under the terms of the eclipse public license(?: v)? ?2 0"),
    ("cddl-1.0", "development", "the contents of this file are subject to the terms of the common development and distribution license"),
    ("cpl-1.0", "accompanying", "the accompanying program is provided under the terms of this common public license"),
    ("cc0-1.0", "waived", "has waived all copyright and related or neighboring rights to"),
    ("cc0-1.0", "waiving", "has dedicated the work to the public domain by waiving all of his or her rights"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("unlicense", "compile", "anyone is free to copy modify publish use compile sell or distribute this software"),
    ("wtfpl", "fuck", "do what the fuck you want to public license"),
    ("zlib", "alter", "to use this software for any purpose including commercial applications and to alter it and redistribute it freely"),
    ("zlib", "misrepresented", "the origin of this software must not be misrepresented"),
    ("libpng", "misrepresented", "the origin of this source code must not be misrepresented"),
    ("bsl-1.0", "hereby", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("busl-1.1", "licensor", "the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use of the licensed work"),
    ("sspl-1.0", "functionality", "if you make the functionality of the program or a modified version available to third parties as a service you must make the service source code available"),
    ("elastic-2.0", "hosted", "you may not provide the software to third parties as a hosted or managed service"),
    ("artistic-1.0", "semblance", "such that the copyright holder maintains some semblance of artistic control over the development of the package"),
    ("artistic-2.0", "establishes", "this license establishes the terms under which a given free software package may be copied modified distributed and or redistributed"),
    ("python-2.0", "python", "this license agreement is between the python software foundation psf and the individual or organization licensee"),
    ("php-3.01", "php", "this product includes php software freely available from"),
    ("ofl-1.1", "font", "neither the font software nor any of its individual components in original or modified versions may be sold by itself"),
    ("ms-pl", "contributor", "each contributor grants you a non exclusive worldwide royalty free copyright license to reproduce its contribution"),
    ("openssl", "openssl", "this product includes software developed by the openssl project for use in the openssl toolkit"),
    ("ruby", "verbatim", "you may make and give away verbatim copies of the source form of the software without restriction"),
    ("json", "evil", "the software shall be used for good not evil"),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("cecill", "cecill", "this software is governed by the cecill(?: b| c)? license under french law"),
    ("osl-3.0", "open", "licensed under the open software license version 3 0"),
    ("afl-3.0", "academic", "licensed under the academic free license version 3 0"),
    ("proprietary", "unauthorized", "unauthorized copying of this file via any medium is strictly prohibited"),
    ("proprietary", "confidential", "this software is the confidential and proprietary information of"),
)
#: label, keywords and pattern: short forms that are licences without that word beside them
SHORT_FORMS = (
    ("apache", "apache", "apache(?: software)? license"),
    ("apache-2.0", "asl", "asl 2 0"),
    ("gpl-1.0", "gpl gpl1 gplv1", "gpl(?: version| v)? ?1(?: 0)?|gplv1"),
    ("gpl-2.0", "gpl gpl2 gplv2", "gpl(?: version| v)? ?2(?: 0)?|gplv2"),
    ("gpl-3.0", "gpl gpl3 gplv3", "gpl(?: version| v)? ?3(?: 0)?|gplv3"),
    ("gpl", "gpl", "under (?:the )?(?:terms of the )?gpl"),
    ("lgpl-2.1", "lgpl lgpl2 lgplv2", "lgpl(?: version| v)? ?2 1|lgplv2 1"),
    ("lgpl-3.0", "lgpl lgpl3 lgplv3", "lgpl(?: version| v)? ?3(?: 0)?|lgplv3"),
    ("lgpl", "lgpl", "under (?:the )?(?:terms of the )?lgpl"),
    ("agpl-3.0", "agpl agpl3 agplv3", "agpl(?: version| v)? ?3(?: 0)?|agplv3|under (?:the )?agpl"),
    ("mpl-2.0", "mpl", "mpl(?: version| v)? 2 0"),
    ("epl-2.0", "epl", "epl(?: version| v)? 2 0"),
    ("eupl-1.2", "eupl", "eupl(?: version| v)? 1 2"),
    ("cc-by-3.0", "cc", "cc by 3 0"),
    ("cc-by-4.0", "cc", "cc by 4 0"),
    ("cc-by-sa-3.0", "cc", "cc by sa 3 0"),
    ("cc-by-sa-4.0", "cc", "cc by sa 4 0"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by-nd-4.0", "cc", "cc by nd 4 0"),
    ("cc-by-nc-4.0", "cc", "cc by nc 4 0"),
    ("cc-by-nc", "cc", "cc by nc"),
    ("cc-by-nc-sa-4.0", "cc", "cc by nc sa 4 0"),
    ("cc-by-nc-nd-4.0", "cc", "cc by nc nd 4 0"),
)
#: How texts refer to a licence, the surest first: priority, certainty, pattern; {id}, {name} and {address} come from the table above, {title} is a name that says what it is
WAYS = (
    (1, 1.0, "spdx license identifier {id}"),
    (2, 0.95, "(?:licensed|released|distributed|published|available|provided|shared) under (?:the )?(?:terms (?:and conditions )?of (?:the )?)?{name}(?: licen[cs]e)?"),
    (3, 0.9, "{address}"),
    (4, 0.8, "{title}"),
)


def rules(spark: SparkSession) -> DataFrame:
    """keyword, label, priority, certainty and pattern, once per keyword. A few hundred rows, whatever the corpus."""
    rows = []
    # a short form takes in the words before it, so that "under the GPL, version 2" hides "under the GPL"
    for priority, certainty, before, own in ((1, 1.0, "", TEXTS), (4, 0.8, "(?:under (?:the )?(?:terms of the )?)?", SHORT_FORMS)):
        rows += [(word, label, priority, certainty, f"(?<= ){before}(?:{pattern})(?= )") for label, keywords, pattern in own for word in keywords.split()]
    for label, keywords, name, address in LICENSES:
        title = TITLES[label] if label in TITLES else name if "licen" in name or label.startswith(("cc", "public")) else f"{name} licen[cs]e"
        for priority, certainty, way in WAYS:
            pattern = way.format(id=label.replace("-", " ").replace(".", " "), name=name, address=address, title=title)
            words = {1: "spdx", 3: address.split()[0].strip("(?:")}.get(priority, keywords)
            rows += [(word, label, priority, certainty, f"(?<= )(?:{pattern})(?= )") for word in words.split()]
    return spark.createDataFrame(rows, "keyword string, label string, priority int, certainty double, pattern string")


def _n_words(piece: Column) -> Column:
    """Words in a text whose words each have a space before them, with one more at the end."""
    return F.length(piece) - F.length(F.replace(piece, F.lit(" "), F.lit(""))) - 1


def _detections(noted: DataFrame) -> DataFrame:
    """row, labels and certainty by the rules, from rows with `words` and the `keywords` among them."""
    held = noted.select("row", "words", F.explode("keywords").alias("keyword"))
    tried = held.join(F.broadcast(rules(noted.sparkSession)), "keyword").where(F.expr("words rlike pattern"))
    parts = F.arrays_zip(F.expr("split(words, pattern, -1)").alias("between"), F.expr("regexp_extract_all(words, pattern, 0)").alias("whole"))
    empty = F.array().cast("array<struct<start:int,stop:int>>")

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["between"])
        stop = start + F.length(F.coalesce(x["whole"], F.lit("")))
        return F.struct(stop.alias("at"), F.when(x["whole"].isNotNull(), F.concat(state["found"], F.array(F.struct(start.alias("start"), stop.alias("stop"))))).otherwise(state["found"]).alias("found"))

    places = tried.withColumn("place", F.explode(F.aggregate(parts, F.struct(F.lit(0).alias("at"), empty.alias("found")), add, lambda s: s["found"])))
    found = places.groupBy("row").agg(F.collect_set(F.struct("place.start", "place.stop", "priority", "label", "certainty")).alias("found"))

    def hides(y: Column, x: Column) -> Column:
        """Whether y holds all of x and comes before it."""
        longer = y["stop"] - y["start"] > x["stop"] - x["start"]
        same = (y["start"] == x["start"]) & (y["stop"] == x["stop"])
        first = (y["priority"] < x["priority"]) | (y["priority"] == x["priority"]) & (longer | same & (F.length(y["label"]) > F.length(x["label"])))
        return (y["start"] <= x["start"]) & (y["stop"] >= x["stop"]) & first

    kept = F.filter("found", lambda x: ~F.exists("found", lambda y: hides(y, x)))
    return found.select("row", kept.alias("kept")).select("row", F.col("kept.label").alias("by_rules"), F.array_max("kept.certainty").alias("certainty"))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document: n_words; the phrases' places (n_base, first_word, last_word) and labels; all labels; score.

    `score` is the certainty of the surest detection, 0.5 for a phrase alone and
    0 without any. Null texts count as empty.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keywords = F.array(*[F.lit(r["keyword"]) for r in rules(docs.sparkSession).select("keyword").distinct().collect()])
    rows = docs.select("doc_id", F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"), F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(text), GAP, " ")), F.lit(" ")).alias("words"))
    rows = rows.withColumn("keywords", F.array_intersect(F.split("words", " "), keywords))
    # only texts with a keyword or a phrase are looked at again
    noted = F.size("keywords") > 0
    for phrase in PHRASES:
        noted = noted | F.contains("words", F.lit(f" {phrase} "))
    rows = checkpointed(rows.withColumn("words", F.when(noted, F.col("words"))).withColumn("row", F.monotonically_increasing_id()))
    noted = rows.where("words is not null")
    counts, firsts, lasts, labels = [], [], [], []
    for phrase, label in PHRASES.items():
        between = F.split("words", f"(?<= ){phrase}(?= )", -1)
        n = F.size(between) - 1
        counts.append(n)
        firsts.append(F.when(n > 0, _n_words(F.get(between, F.lit(0)))))
        lasts.append(F.when(n > 0, F.col("n_words") - _n_words(F.element_at(between, -1)) - len(phrase.split())))
        labels.append(F.when(n > 0, F.lit(label)))
    base = noted.select("row", sum(counts[1:], counts[0]).alias("n_base"), F.least(*firsts).alias("first_word"), F.greatest(*lasts).alias("last_word"), F.array_compact(F.array(*labels)).alias("base"))
    found = rows.drop("words", "keywords").join(base, "row", "left").join(_detections(noted), "row", "left")
    none = F.array().cast("array<string>")
    base, by_rules = F.coalesce("base", none), F.coalesce("by_rules", none)
    said = lambda x: F.array_join(F.array_sort(F.array_distinct(x)), ",")
    score = F.greatest(F.coalesce("certainty", F.lit(0.0)), F.when(F.size(base) > 0, 0.5).otherwise(0.0))
    return found.select("doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), F.col("first_word").cast("long"), F.col("last_word").cast("long"), said(base).alias("base_labels"), said(F.concat(base, by_rules)).alias("labels"), score.alias("score"))
