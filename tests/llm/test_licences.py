"""The licence classifier on notices it was not trained on word by word, on other licences, and on ordinary text."""

import random

import pytest
from pyspark.sql import SparkSession

from airlog.llm import licences

WORDS = "the driver lost a house under free work software public see version river license to use and of was in".split()


def _ordinary(rng: random.Random, count: int) -> list[bytes]:
    """Made-up paragraphs without any notice."""
    return [" ".join(rng.choices(WORDS, k=rng.randint(1, 40))).encode() for _ in range(count)]


@pytest.fixture(scope="module")
def model() -> licences.LicenceModel:
    return licences.train(_ordinary(random.Random(1), 2000))


NOTICES = {
    "// Licensed under the Apache License, Version 2.0": "Apache-2.0",
    "released under the mit license": "MIT",
    "MIT License": "MIT",
    "This project was started in 2014 by volunteers and is released under the MIT License.": "MIT",
    "Permission is hereby granted, free of charge, to any person": "MIT",
    "Code licensed under the GNU General Public License, version 2": "GPL",
    "This program is free software: you can redistribute it\nand/or modify it under the terms of the GNU General\nPublic License as published": "GPL",
    "modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation": "AGPL",
    "Use of this source code is governed by a BSD-style license": "BSD",
    "Licensed under the Mozilla Public License 2.0": "MPL-2.0",
    "Licensed under CC BY-SA 4.0": "CC-BY-SA",
    "Text licensed under CC BY-NC 4.0.": "CC-BY-NC",
    # Licences of no listed family.
    "Licensed under the Sleepycat License.": "unknown",
    "The tools are released under the Eclipse Public License, version 2.": "unknown",
    "You can redistribute it and/or modify it under the terms of the CeCILL License as published by its authors": "unknown",
}


def test_held_out_accuracy(model: licences.LicenceModel):
    notices = [*NOTICES]
    found = model.find([n.encode() for n in notices])
    assert [(notices[at], family) for at, family, *_ in found] == [*NOTICES.items()]

    ordinary = _ordinary(random.Random(2), 3000)
    # Words of notices in random order come close to notices by chance.
    assert len(model.find(ordinary)) < 0.002 * len(ordinary)


def test_notice_inside_long_paragraph(model: licences.LicenceModel):
    rng = random.Random(3)
    for notice, family in NOTICES.items():
        if len(notice.split()) > 2:
            before, after = (" ".join(rng.choices(["river", "house", "driver", "lost"], k=200)) for _ in range(2))
            assert [f for _, f, *_ in model.find([f"{before} {notice} {after}".encode()])] == [family], notice


def test_odd_texts(spark: SparkSession, model: licences.LicenceModel):
    texts = [None, "", "\n\n", "a " * 100_000 + "\n \nReleased under the MIT License.\n", "Licensed under CC BY 4.0.\r\n\r\nLicensed under CC BY 4.0.", "MIT"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    notices = rows.select("doc_id", licences.licences("text", model).alias("notices"))
    found = {r.doc_id: [(n.paragraph, n.family) for n in r.notices] for r in notices.collect()}
    assert found == {0: [], 1: [], 2: [], 3: [(1, "MIT")], 4: [(0, "CC-BY"), (1, "CC-BY")], 5: []}
    assert notices.where("doc_id < 0").count() == 0


def test_model_of_empty_table(spark: SparkSession):
    trained = licences.train_on(spark.createDataFrame([], "doc_id int, text string"))
    assert [family for _, family, *_ in trained.find([b"Released under the MIT License."])] == ["MIT"]
