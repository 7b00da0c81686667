"""License wordings as they occur in files, and sentences that only mention licences; most are shortened for the test."""

from __future__ import annotations

from shopstream.llm import licenses

NAMED = {
    "Licensed under GPLv3": "gpl-3.0", "licensed under the GPL v2.": "gpl-2.0", "SPDX-License-Identifier: GPL-3.0-or-later": "gpl-3.0",
    "SPDX-License-Identifier: GPL-2.0-only": "gpl-2.0", "Released under the GNU GPL": "gpl", "distributed under AGPLv3": "agpl",
    "License: AGPL-3.0": "agpl", "Licensed under LGPL-2.1": "lgpl", "available under the LGPLv3": "lgpl", "License: MPL-2.0": "mpl",
    "subject to the terms of the Mozilla Public License, v. 2.0": "mpl", "Licensed under CC BY 4.0": "cc-by", "Licensed under CC BY-SA 3.0": "cc-by-sa",
    "Licensed under CC BY-NC 4.0.": "cc-by-nc", "Licensed under CC BY-ND 4.0": "cc-by-nd", "Licensed under CC BY-NC-SA 4.0": "cc-by-nc-sa",
    "licensed under CC BY-NC-ND 4.0": "cc-by-nc-nd", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 License": "cc-by-sa",
    "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike License": "cc-by-nc-sa",
    "licensed under a Creative Commons Attribution-NonCommercial-NoDerivs License": "cc-by-nc-nd",
    "licensed under a Creative Commons Attribution-NoDerivatives License": "cc-by-nd", "released under CC0": "cc0", "released under BSD": "bsd",
    "License: ISC": "isc", "released under the zlib license": "zlib", "Apache License, Version 2.0": "apache", "Licensed under Apache-2.0": "apache-2.0",
    "MIT License": "mit", "Eclipse Public License 2.0": "epl", "Boost Software License": "bsl", "SIL Open Font License": "ofl",
    "All rights reserved.": "all-rights-reserved", "placed in the public\ndomain": "public-domain",
}
UNNAMED = {
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that": "isc",
    "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable": "zlib",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
    "Permission is hereby granted, free of charge, to any person or organization obtaining a copy": "bsl",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided": "bsd",
    "This program is free software: you can redistribute it and/or modify it under": "gpl",
    "This library is free software; you can redistribute it and/or modify it under": "lgpl",
    "This is free and unencumbered software released into the public domain.": "unlicense",
    "Unauthorized copying of this file, via any medium, is strictly prohibited": "proprietary",
}
MENTIONS = [
    "She passed her driving test and got a license.", "The MIT campus is in Cambridge.", "An Apache helicopter landed.", "The general public was pleased.",
    "Creative people share common ideas.", "He was licensed to kill.", "The city issued a fishing licence.", "Under the new law, BSD fans met.",
    "We sell by weight: cc by the litre.", "The eclipse was public and free.", "Take a permission slip, free of charge.", "The boost was not software.",
    "A public domain expert spoke.", "The license plate was stolen.", "Liquor licences are dear.", "GPL prices rose at the pump.", "The unlicensed driver fled.",
    "Redistribution of wealth is debated.", "The authors will be held liable.", "Reserved seats have all rights.",
]


def test_real_wordings_and_mere_mentions(spark):
    expected = NAMED | UNNAMED
    rows = [(text, text) for text in [*expected, *MENTIONS]]
    found = {r.key: r.labels.split(",") for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()}
    assert {text: found[text] for text, label in expected.items() if label not in found[text]} == {}
    assert {text: found[text] for text in MENTIONS if found[text] != [""]} == {}


def test_longer_names_replace_shorter_ones(spark):
    text = "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike License"
    row = licenses.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.labels == "cc-by-nc-sa"
