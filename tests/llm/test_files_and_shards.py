import random
import base64
import hashlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from controlscope.llm import license_scan, sharding, warc_archive


def test_pages_survive_the_archive(spark, nothing):
    # made-up pages; the third and fifth repeat others
    pages = [(1, "http://x.test/a", "<p>é</p>" * 50), (2, None, None), (3, "http://x.test/b\r\nX: y", "<p>é</p>" * 50), (4, "u", "\r\n\r\nWARC/1.1\r\n"), (5, "u", ""), (None, "u", "<p>é</p>" * 50)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)
    folder = warc_archive.archive_folder(spark)
    rows = {r.page_id: r for r in warc_archive.read_archives(warc_archive.write_archives(df, folder), folder).collect()}
    assert len(rows) == 6
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert rows[page_id].payload_bytes == len(payload)
        assert rows[page_id].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert rows[page_id].payload in (None, payload)
    assert {i: rows[i].refers_to for i in rows} == {1: 3, 2: 5, 3: None, 4: None, 5: None, None: 3}
    assert all((r.record_type == "revisit") == (r.refers_to is not None) == (r.payload is None) for r in rows.values())
    empty = warc_archive.archive_folder(spark)
    assert warc_archive.read_archives(warc_archive.write_archives(df.limit(0), empty), empty).count() == 0


def test_shards_are_even_and_slots_gapless(odd, odd_rows, nothing):
    for shards in (1, 7, 40):
        rows = sharding.shuffle_into_shards(odd, shards, block_rows=2).collect()
        assert Counter((r.doc_id, r.text) for r in rows) == Counter((r[0], r[1]) for r in odd_rows)
        sizes = Counter(r.shard for r in rows)
        assert max(sizes.values()) - min(sizes[s] for s in range(shards)) <= 1
        for shard, size in sizes.items():
            assert sorted(r.slot for r in rows if r.shard == shard) == list(range(size))
    assert sharding.shuffle_into_shards(nothing, 4).count() == 0


def test_counts_follow_the_uniform_shuffle():
    random = np.random.default_rng(1)
    own = [sharding.draw_hypergeometric(random, 300, 700, 100) for _ in range(4000)]
    assert abs(np.mean(own) - 30) < 0.3 and abs(np.var(own) - 100 * 0.3 * 0.7 * 900 / 999) < 1.5
    matrix = np.array(sharding.communication_matrix([5, 0, 11, 4], [7, 7, 6], 3))
    assert matrix.sum(axis=0).tolist() == [7, 7, 6] and matrix.sum(axis=1).tolist() == [5, 0, 11, 4]
    assert sharding.draw_hypergeometric(random, 10**12, 10**12, 10**9) // 10**6 in range(499, 502)


def test_notices_are_found_where_they_stand(spark, odd, nothing):
    filler = "plain words of no concern " * 40
    texts = [f"{filler}Licensed under the APACHE license,\nversion 2.0! {filler}", f"{filler} licensed software", None, "", "Released under the MIT License.", "this license is under review"]
    texts.append("Permission is hereby granted, free of cost, to any person obtaining a copy of this software and associated documentation files")
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    library = license_scan.notices(spark)
    found = {(r.doc_id, r.license): r for r in license_scan.scan(df, library).collect()}
    assert {(0, "Apache-2.0"), (4, "MIT")} <= set(found) <= {(0, "Apache-2.0"), (4, "MIT"), (6, "MIT")}
    assert found[0, "Apache-2.0"].first_word == 200 and found[0, "Apache-2.0"].containment == 1
    assert license_scan.scan(odd, library).count() == license_scan.scan(nothing, library).count() == 0
    assert license_scan.scan(df, library.limit(0)).count() == 0


def test_related_licenses_are_told_apart(spark):
    # made-up notices in the usual wordings
    program = "This program is free software{} you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation{} either version {} of the License, or (at your option) any later version."
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. "
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"
    isc = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
    creative = "This work is licensed under a Creative Commons {} International License."
    texts = [
        (program.format(";", "", ";", 2), "GPL-2.0"), (program.format(":", "", ",", 3), "GPL-3.0"), (program.format(";", "Lesser ", ";", "2.1"), "LGPL-2.1"),
        (program.format(":", "Lesser ", ",", 3), "LGPL-3.0"), (program.format(":", "Affero ", ",", 3), "AGPL-3.0"), (program.format(":", "", ",", 3).split(", either")[0], "GPL"),
        (bsd + "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS", "BSD-2-Clause"), (bsd + "3. Neither the name of the copyright holder nor the names of its contributors", "BSD-3-Clause"), (bsd[:150], "BSD"),
        (mit + ", subject to the following conditions:", "MIT"), (mit + ". THE SOFTWARE IS PROVIDED AS IS", "MIT-0"), ("Licensed under the MIT License", "MIT"), ("SPDX-License-Identifier: MIT", "MIT"),
        (isc + ", provided that the above copyright notice", "ISC"), (isc + ". THE SOFTWARE IS PROVIDED AS IS", "0BSD"),
        (creative.format("Attribution 4.0"), "CC-BY-4.0"), (creative.format("Attribution-ShareAlike 4.0"), "CC-BY-SA-4.0"), (creative.format("Attribution-NonCommercial 4.0"), "CC-BY-NC-4.0"), (creative.format("Attribution-NonCommercial-ShareAlike 3.0"), "CC-BY-NC-SA-3.0"),
        ("This is free and unencumbered software released into the public domain.", "Unlicense"), ("Released under CC0 1.0 Universal", "CC0-1.0"), ("Available under the GNU GPL v2", "GPL-2.0"), ("under the Mozilla Public License 1.1", "MPL-1.1"),
    ]
    df = spark.createDataFrame([(i, f"some words before {text} and some after") for i, (text, _) in enumerate(texts)], "doc_id long, text string")
    found = {(r.doc_id, r.license) for r in license_scan.scan(df, license_scan.notices(spark)).collect()}
    assert found == {(i, license) for i, (_, license) in enumerate(texts)}


def test_short_templates_are_retrieved_from_longer_windows(spark):
    words = [f"w{i}" for i in range(4000)]
    rows = [(words[i : i + 7], words[i : i + 8]) for i in range(0, 4000, 8)]
    df = spark.createDataFrame(rows, "template array<string>, around array<string>")
    config = license_scan.ScanConfig()
    bands = lambda name: license_scan._bands(license_scan._shingles(F.col(name), config.shingle_words), config)
    assert df.where(F.arrays_overlap(bands("template"), bands("around"))).count() >= 499


def test_short_statements_and_headings_are_found(spark):
    texts = [
        ("License: MIT", "MIT"), ("License: Apache-2.0", "Apache-2.0"), ("This library is MIT licensed", "MIT"), ("Licensed under the EUPL v1.2", "EUPL-1.2"),
        ("Artistic License 2.0", "Artistic-2.0"), ("Dieser Text steht unter CC BY 4.0.", "CC-BY-4.0"), ("Apache License Version 2.0, January 2004", "Apache-2.0"),
        ("GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007", "GPL-3.0"), ("Mozilla Public License Version 2.0 1. Definitions", "MPL-2.0"), ("a license mitigates risk", None), ("a driving license with a photo", None),
    ]
    df = spark.createDataFrame([(i, f"Some words before. {text}") for i, (text, _) in enumerate(texts)], "doc_id long, text string")
    found = {(r.doc_id, r.license) for r in license_scan.scan(df, license_scan.notices(spark)).collect()}
    assert found == {(i, license) for i, (_, license) in enumerate(texts) if license}


def test_scan_equals_exact_containment_in_all_windows(spark):
    # made-up templates and texts that hold them whole, changed or in part
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdef") for _ in range(6))
    templates = [[word() for _ in range(n)] for n in (6, 12, 20, 30)]
    texts = []
    for i in range(60):
        own = list(templates[i % 4])
        for _ in range(i // 20):
            own[rng.randrange(len(own))] = word()
        texts.append([word() for _ in range(rng.randint(0, 40))] + own[: len(own) - i % 3] + [word() for _ in range(30)])
    shingles = lambda words: {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))}

    def contained(words, template, length):
        return max(len(shingles(words[k : k + length]) & shingles(template)) / len(shingles(template)) for k in range(len(words))) >= 0.8

    df = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    library = spark.createDataFrame([(str(n), " ".join(t)) for n, t in enumerate(templates)], "license string, text string")
    found = {(r.doc_id, int(r.license)) for r in license_scan.scan(df, library).collect()}
    exact = lambda spread: {(i, n) for i, words in enumerate(texts) for n, t in enumerate(templates) if contained(words, t, int(len(t) * spread))}
    assert exact(1) <= found <= exact(1.4) and 15 < len(found) < 60
