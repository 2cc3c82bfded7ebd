"""Labels of usual licence notices, and none for texts that only use the same words."""

from tessera.llm.licenses import licence_report

NOTICES = {
    "License: MIT": "mit",
    '{"name": "x", "license": "MIT"}': "mit",
    "This is MIT-licensed code.": "mit",
    "GPLv3": "gpl-3",
    "lgplv2.1 or later": "lgpl-2.1",
    "License :: OSI Approved :: Apache Software License": "apache",
    "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation": "gpl",
    "You should have received a copy of the GNU Affero General Public License along with this program.": "agpl",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2.0",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer": "bsd",
    "This is free and unencumbered software released into the public domain.": "unlicense",
    "SPDX-License-Identifier: BSD-3-Clause": "bsd",
}
PLAIN = ["She got her driving license in May, under the terms of her contract.", "The apache helicopter landed at MIT.", "boost the software", "", None]


def test_usual_notices_get_their_label(spark):
    texts = [*NOTICES, *PLAIN]
    got = {r.doc_id: r for r in licence_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    missed = {t: got[i].labels for i, t in enumerate(NOTICES) if NOTICES[t] not in got[i].labels.split(",")}
    assert not missed
    assert [got[len(NOTICES) + i].labels for i in range(len(PLAIN))] == [""] * len(PLAIN)
