"""Licence notices in the stored documents, against a plain search for their wording."""

from cartwheel.llm.licences import document_licences, find_licences, train_licence_model
from tests.conftest import data_dir

WORDING = {"apache": "the Apache License", "mit": "the MIT License", "gpl": "GNU General Public License", "cc-by-nc": "CC BY-NC"}


def test_stored_documents(spark):
    folder = data_dir("sf0.1")
    texts = dict(map(tuple, spark.read.parquet(folder + "/documents.parquet").select("doc_id", "text").collect()))
    want = {d: sorted(f for f, w in WORDING.items() if w in (t or "")) for d, t in texts.items()}
    found = {r.doc_id: [f for f in r.families.split(",") if f] for r in document_licences(spark, folder).collect()}
    assert len(found) == len(texts)
    wrong = [(d, want[d], found[d]) for d in texts if want[d] != found[d]]
    assert sum(map(bool, want.values())) > 50
    assert len(wrong) <= 0.05 * sum(map(bool, want.values())), wrong[:5]


WRAPPED = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:""",
    "bsd": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.""",
    "gpl": """ * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.""",
}


def test_wrapped_notices(spark):
    before = "Some words about the program\n\n"
    docs = spark.createDataFrame([(f, before + t) for f, t in WRAPPED.items()], "doc_id string, text string")
    model = train_licence_model(spark.read.parquet(data_dir("sf0.01") + "/documents.parquet"))
    found = {r.doc_id: [(x.paragraph, x.family) for x in r.licences] for r in find_licences(docs, model).collect()}
    assert found == {f: [(2, f)] for f in WRAPPED}


def test_odd_rows(spark):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\")"
    texts = [None, "", "\n\n", "word " * 200_000, "first\n" + notice, "the license was lost"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, licences int")
    rows = {r.doc_id: [(x.paragraph, x.family) for x in r.licences] for r in find_licences(docs, train_licence_model(docs)).collect()}
    assert rows == {0: [], 1: [], 2: [], 3: [], 4: [(1, "mit")], 5: []}
    assert find_licences(docs.limit(0), train_licence_model(docs.limit(0))).collect() == []


RELATED = {
    "This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public\nLicense as published by the Free Software Foundation; either\nversion 2.1 of the License, or (at your option) any later version.": "lgpl",
    "Distributed under the GNU Lesser General Public License, version 3": "lgpl",
    "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU Affero General Public License as\npublished by the Free Software Foundation, either version 3 of the\nLicense, or (at your option) any later version.": "agpl",
    "This work is licensed under the GNU General Public License, version 2": "gpl",
    "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License": "cc-by-nd",
    "Licensed under CC BY-ND 4.0": "cc-by-nd",
    "Licensed under CC BY 4.0": "cc-by",
    "Photos: licensed under CC BY-NC-SA 4.0": "cc-by-nc-sa",
    "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies.": "isc",
    "To the extent possible under law, the authors have waived all copyright and related or neighboring rights to this software": "cc0",
    "This program and the accompanying materials are made available under the\nterms of the Eclipse Public License 2.0 which is available online": "epl",
    "// SPDX-License-Identifier: MIT": "mit",
    "# SPDX-License-Identifier: GPL-2.0-only": "gpl",
    "/* SPDX-License-Identifier: LGPL-2.1-or-later */": "lgpl",
    "SPDX-License-Identifier: Apache-2.0": "apache",
    "SPDX-License-Identifier: Somebodys-Own": "",
    "The public library has a general licence to lend films, and readers may copy a page": "",
    "Permission to enter the building was granted to every person by the owner": "",
}


def test_related_families_are_told_apart(spark):
    docs = spark.createDataFrame([(i, "Some words\n\n" + t) for i, t in enumerate(RELATED)], "doc_id int, text string")
    model = train_licence_model(spark.read.parquet(data_dir("sf0.01") + "/documents.parquet"))
    found = {r.doc_id: ",".join(sorted({x.family for x in r.licences})) for r in find_licences(docs, model).collect()}
    assert {t: found[i] for i, t in enumerate(RELATED)} == RELATED
