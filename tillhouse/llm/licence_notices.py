"""Names and notices of well-known licences, and labelled examples generated from them."""

from __future__ import annotations

import random
from collections.abc import Iterator
from typing import NamedTuple

NO_NOTICE, UNKNOWN = "none", "unknown"

# Common names and identifiers for each licence family.
LICENCE_NAMES = {
    "MIT": ["the MIT License", "the MIT licence", "MIT", "the Expat License"],
    "Apache": ["the Apache License, Version 2.0", "the Apache License", "Apache-2.0"],
    "BSD": [
        "the BSD 3-Clause License",
        "the BSD License",
        "BSD-2-Clause",
        "a BSD-style license",
    ],
    "ISC": ["the ISC License", "ISC"],
    "MPL": [
        "the Mozilla Public License, v. 2.0",
        "the Mozilla Public License",
        "MPL-2.0",
    ],
    "GPL": [
        "the GNU General Public License, version 2",
        "the GNU General Public License",
        "the GNU GPL",
        "GPL-3.0-or-later",
        "GPL-2.0",
        "GPLv3",
    ],
    "LGPL": [
        "the GNU Lesser General Public License",
        "the GNU LGPL",
        "LGPL-2.1",
        "LGPL-3.0",
    ],
    "AGPL": ["the GNU Affero General Public License", "the GNU AGPL", "AGPL-3.0"],
    "CC-BY": [
        "CC BY 4.0",
        "CC BY",
        "a Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-SA": ["CC BY-SA 4.0", "CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "CC-BY-ND": [
        "CC BY-ND 4.0",
        "CC BY-ND",
        "Creative Commons Attribution-NoDerivatives",
    ],
    "CC-BY-NC": [
        "CC BY-NC 4.0",
        "CC BY-NC",
        "CC BY-NC-SA 3.0",
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial",
    ],
    "public-domain": ["CC0 1.0 Universal", "CC0", "the Unlicense"],
}
# The standard notices, or their opening sentences.
NOTICES = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files, to deal in the Software without restriction"
    ],
    "Apache": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License."
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met"
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted"
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    ],
    **{
        family: [
            f"This {work_type} is free software: you can redistribute it and/or modify it under the"
            f" terms of the GNU {variant} Public License as published by the Free Software Foundation"
        ]
        for family, work_type, variant in [
            ("GPL", "program", "General"),
            ("LGPL", "library", "Lesser General"),
            ("AGPL", "program", "Affero General"),
        ]
    },
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
    ],
    "proprietary": [
        "All rights reserved.",
        "No part of this publication may be reproduced without prior written permission.",
        "Proprietary and confidential. Unauthorized copying is strictly prohibited.",
    ],
}
TEMPLATES = [
    (family, text)
    for table in (LICENCE_NAMES, NOTICES)
    for family in table
    for text in table[family]
]
CLASSES = [NO_NOTICE, UNKNOWN, *dict.fromkeys(family for family, _ in TEMPLATES)]

# Sentence templates that accept any licence name.
_SENTENCE_TEMPLATES = [
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
    "The project is released under {}.",
    "Distributed under the terms of {}.",
    "SPDX-License-Identifier: {}",
    "License: {}",
    "Content is available under {} unless otherwise noted.",
    "Copyright (c) 2021 the authors. This software is made available under {}.",
    "Use of this source code is governed by {}, which can be found in the LICENSE file.",
    "Copyright 2019. All rights reserved. Licensed under {}.",
    "You may copy and distribute this file under the terms of {}.",
]
# Fictional licences that train the model to label notices from other families as unknown.
_UNKNOWN_LICENCE_NAMES = [
    "the Harbour Public License",
    "the Quill License, Version 2.0",
    "the Lantern General License, version 3",
    "OPX-1.0",
    "a Meadow Commons 4.0 International License",
    "the Tern Software Licence",
    "a separate license agreement",
]
# Synthetic sentences that use licence vocabulary but are not licence notices.
_HARD_NEGATIVES = [
    "She studied physics at MIT and now works under the dean.",
    "The Apache server was upgraded to version 2.0 last week.",
    "The general public may use the library free of charge.",
    "He lost his driving license and was released under supervision.",
    "All seats are reserved, and all rights of way stay open.",
    "The creative team met on the commons to discuss the project.",
    "This software has a new version with better documentation and fewer files.",
    "The GNU compiler runs on BSD and on many other systems.",
    "Permission was granted to any person who asked for a copy of the report.",
    "The source of the river can be found in the international park.",
    "Mozilla published version 3.0 of the program, and the public can use it.",
    "Send the file by mail and cc the authors of this work.",
]
_HOLDOUT_INTERVAL = 4
_NUM_EXCERPTS = 24
_MIN_EXCERPT_LENGTH = 8


class Example(NamedTuple):
    """A labelled paragraph. ``held_out`` examples are used for calibration, not training."""

    label: str
    text: str
    held_out: bool


def generate_examples() -> Iterator[Example]:
    """Yield each licence name in each template, then excerpts of notices and hard negatives."""
    for label, names in (LICENCE_NAMES | {UNKNOWN: _UNKNOWN_LICENCE_NAMES}).items():
        for i, template in enumerate(_SENTENCE_TEMPLATES, 1):
            for name in names:
                yield Example(label, template.format(name), i % _HOLDOUT_INTERVAL == 0)
    rng = random.Random(0)
    for label, texts in (NOTICES | {NO_NOTICE: _HARD_NEGATIVES}).items():
        for i in range(1, _NUM_EXCERPTS + 1):
            for words in map(str.split, texts):
                length = rng.randint(min(len(words), _MIN_EXCERPT_LENGTH), len(words))
                excerpt = words[rng.randint(0, len(words) - length) :][:length]
                yield Example(label, " ".join(excerpt), i % _HOLDOUT_INTERVAL == 0)
