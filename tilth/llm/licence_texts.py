"""Reference text for common licences, and synthetic training examples generated from it."""

import random
from typing import NamedTuple

UNKNOWN = "unknown"

# Names and aliases of public licences, by family.
LICENCE_NAMES = {
    "agpl": [
        "GNU Affero General Public License",
        "GNU AGPL",
        "AGPL-3.0",
        "AGPL license",
        "AGPLv3",
    ],
    "apache": ["Apache License", "Apache Software License", "Apache-2.0"],
    "bsd": ["BSD License", "BSD-3-Clause", "BSD-2-Clause", "BSD-style license"],
    "cc-by": ["CC BY", "Creative Commons Attribution"],
    "cc-by-nc": [
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial",
    ],
    "cc-by-nd": [
        "CC BY-ND",
        "Creative Commons Attribution-NoDerivatives",
        "Creative Commons Attribution-NoDerivs",
    ],
    "cc-by-sa": ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "gpl": [
        "GNU General Public License",
        "GNU GPL",
        "GPL-3.0",
        "GPL-2.0",
        "GPL license",
        "GPLv2",
        "GPLv3",
    ],
    "lgpl": [
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "GNU LGPL",
        "LGPL-2.1",
        "LGPL-3.0",
    ],
    "mit": ["MIT License", "Expat License"],
    "mpl": ["Mozilla Public License", "MPL-2.0"],
    "public-domain": ["CC0 1.0", "Creative Commons Zero", "Unlicense"],
}

# Excerpts from licence texts and standard notices, by family.
CLAUSES = {
    "apache": [
        "You may not use this file except in compliance with the License.",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Redistributions of source code must retain the above copyright notice",
    ],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "The above copyright notice and this permission notice shall be included in all copies",
        "SPDX-License-Identifier: MIT",
    ],
    "mpl": [
        "If a copy of the MPL was not distributed with this file, You can obtain one"
    ],
    "proprietary": [
        "All rights reserved.",
        "Proprietary and confidential.",
        "Unauthorized copying of this file is strictly prohibited.",
        "No part of this publication may be reproduced",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "Dedicated to the public domain.",
        "This work is in the public domain.",
    ],
}

# Common phrasings of a licence statement.
STATEMENT_TEMPLATES = [
    "{}",
    "Licensed under the {}.",
    "Licensed under {}.",
    "This work is licensed under a {} International License.",
    "This project is released under the {}.",
    "Distributed under the terms of the {}; see the LICENSE file for details.",
    "Text is available under the {}; additional terms may apply.",
    "Use of this source code is governed by the {}.",
    "This file is subject to the terms of the {}.",
    "This program is free software: you can redistribute it and/or modify it under the terms of the {} as published"
    " by the Free Software Foundation.",
    "You should have received a copy of the {} along with this program.",
    "SPDX-License-Identifier: {}",
    "License: {}",
]
VERSIONS = ["", "", ", Version 2.0", ", version 3", " 3.0", " 4.0", " v2"]

# Synthetic sentences that resemble licence text but belong to none of the families above.
HARD_NEGATIVES = [
    "The pilot's license expired in May.",
    "The shop is licensed to sell wine.",
    "They studied at MIT and later taught there.",
    "Er kam mit dem Zug und ging mit der Familie essen.",
    "The Apache web server listens on port 80.",
    "The garden is open to the general public.",
    "All seats are reserved, and members have voting rights.",
    "All rights of way were closed.",
    "Creative people meet on the commons.",
    "The domain name is public.",
    "Version 2.0 was released under great pressure.",
    "Permission was granted to copy the report free of charge.",
    "GNU tools run on BSD systems too.",
    "Send the file by mail, with a cc to the office.",
    "Read the license before you use this software.",
]
UNKNOWN_LICENCE_NAMES = [
    "Acme Commercial License",
    "Example Public License",
    "terms of your lease",
    "same license",
    "law",
]


class Example(NamedTuple):
    paragraph: str
    family: str


def templates() -> list[Example]:
    return [
        Example(text, family)
        for table in (LICENCE_NAMES, CLAUSES)
        for family, texts in table.items()
        for text in texts
    ]


def generate_training_examples() -> list[Example]:
    """Generate examples for every name and statement combination, clause and hard negative, with and without noise.

    Noise words are sampled from the same texts. Noise-only examples are labelled unknown so that no single word
    determines the prediction.
    """
    rng = random.Random(0)
    clean = [
        Example(statement.format(name + rng.choice(VERSIONS)), family)
        for family, names in {**LICENCE_NAMES, UNKNOWN: UNKNOWN_LICENCE_NAMES}.items()
        for name in names
        for statement in STATEMENT_TEMPLATES
    ]
    clean += 6 * [
        Example(text, family)
        for family, texts in {**CLAUSES, UNKNOWN: HARD_NEGATIVES}.items()
        for text in texts
    ]
    one_word_names = {
        name for names in LICENCE_NAMES.values() for name in names if name.isalnum()
    }
    noise_words = sorted(
        {word for text, _ in clean for word in text.replace("-", " ").split()}
        - one_word_names
    )

    def sample_noise() -> str:
        return "".join(
            f" lorem {word} ipsum "
            for word in rng.sample(noise_words, rng.randrange(7))
        )

    noisy = [
        Example(sample_noise() + text + sample_noise(), family)
        for text, family in clean
    ]
    return (
        clean
        + noisy
        + [Example(sample_noise() + sample_noise(), UNKNOWN) for _ in clean]
    )
