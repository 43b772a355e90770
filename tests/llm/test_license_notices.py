"""License notices as projects write them, some with words put in, replaced or left out for the test."""

from asset_insights.llm import licenses

NOTICES = {
    "it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of "
    "the License, or (at your option) any later version.": "gpl,gpl-3.0",
    "the GNU General Public License as published by the Free Software Foundation; version 2 of the License.": "gpl,gpl-2.0",
    "under version 2 of the GNU General Public License": "gpl,gpl-2.0",
    "GNU General Public License, version 3": "gpl,gpl-3.0",
    "GNU General Public License": "gpl",
    "GNU Lesser General Public License, version 3": "lgpl",
    "Apache License 2.0": "apache,apache-2.0",
    "Licensed under the Apache License, Version 1.1": "apache",
    "Licensed to you under the Apache License, Version 2.0": "apache,apache-2.0",
    "Licensed under CC BY 4.0": "cc-by,cc-by-4.0",
    "Licensed under the CC BY-NC 4.0": "cc-by,cc-by-nc-4.0",
    "Licensed under CC BY-NC-SA 4.0": "cc-by",
    "under a Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa-4.0",
    "Permission is hereby granted, free of charge, to any individual obtaining a copy of this software": "mit",
    "Redistribution and use in source and compiled forms, with or without modification, are permitted": "bsd",
    "This Source Code Form is subject to the conditions of the Mozilla Public License, v. 2.0": "mpl-2.0",
    "Permission is granted to any person who asks": "",
}


def test_varied_notices_keep_their_license(spark):
    frame = spark.createDataFrame([(notice, f"Hello there. {notice} And more.") for notice in NOTICES], "doc_id string, text string")
    assert {r.doc_id: r.labels for r in licenses.scan(frame).collect()} == NOTICES
