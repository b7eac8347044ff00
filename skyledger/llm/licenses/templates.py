"""License family definitions, and synthetic training paragraphs built from their names and standard wording."""

from __future__ import annotations

import random
import re
import string
from typing import NamedTuple

NO_LICENSE, UNKNOWN = "none", "unknown"

# Names used for each family in notices. Families are ordered from most to least restrictive.
LICENSE_NAMES = {
    "proprietary": ["proprietary license", "end user license agreement"],
    "CC-BY-NC": [
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "Attribution-NonCommercial",
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution Non-Commercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
    ],
    "CC-BY-ND": [
        "CC BY-ND",
        "Creative Commons Attribution-NoDerivatives",
        "Creative Commons Attribution-NoDerivs",
    ],
    "AGPL": [
        "Affero General Public License",
        "GNU Affero General Public License",
        "Affero GPL",
        "AGPL",
        "AGPLv3",
    ],
    "GPL": ["GNU General Public License", "GNU GPL", "GPL", "GPLv2", "GPLv3"],
    "CC-BY-SA": [
        "CC BY-SA",
        "Creative Commons Attribution-ShareAlike",
        "Creative Commons Attribution-Share Alike",
    ],
    "LGPL": [
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "Lesser GPL",
        "LGPL",
        "LGPLv3",
    ],
    "MPL": ["Mozilla Public License", "MPL"],
    "Apache": ["Apache License", "Apache Software License", "Apache-2.0"],
    "CC-BY": ["CC BY", "Creative Commons Attribution"],
    "BSD": ["BSD License", "BSD-3-Clause", "BSD-2-Clause", "BSD-style license"],
    "MIT": ["MIT License", "MIT", "Expat License"],
    "public-domain": [
        "CC0",
        "Unlicense",
        "Creative Commons Zero",
        "Public Domain Dedication",
    ],
}

# Families whose names and texts differ by only a few words.
RELATED_FAMILIES = [
    ("AGPL", "GPL", "LGPL"),
    ("CC-BY-NC", "CC-BY-ND", "CC-BY-SA", "CC-BY"),
]

# Patterns for Creative Commons terms in normalized lowercase text, most restrictive first.
CC_TERM_PATTERNS = {
    "CC-BY-NC": (
        r"\bnc\b|\b(?:non|no|nicht) ?[ck]omm?er[cz]|\b(?:not|no|pas|keine) (?:\S+ ){0,6}[ck]omm?er[cz]"
        r"|commercial (?:\S+ ){0,3}(?:not|prohibited|forbidden)"
    ),
    "CC-BY-ND": r"\bby nd\b|\bno ?deriv|keine bearbeitung|pas de modification|\bsin ?(?:obra )?derivad",
    "CC-BY-SA": r"\bby sa\b|\bshare ?alike|gleichen bedingungen|mêmes conditions|compartir ?igual",
}

# "All rights reserved" in English, French, German and Spanish.
RIGHTS_RESERVED_NOTICES = [
    "All rights reserved.",
    "Tous droits réservés.",
    "Alle Rechte vorbehalten.",
    "Todos los derechos reservados.",
]


class FullText(NamedTuple):
    """A full license text: its first distinctive sentence, the word count from there, and other families it names."""

    family: str
    n_words: int
    opening: str
    mentions: tuple[str, ...] = ()


# The opening sentences are quoted from the licenses.
FULL_TEXTS = [
    FullText(
        "AGPL",
        5500,
        "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works,"
        " specifically designed to ensure cooperation with the community in the case of network server software.",
        ("GPL",),
    ),
    FullText(
        "GPL",
        5600,
        "The GNU General Public License is a free, copyleft license for software and other kinds of works.",
        ("AGPL", "LGPL"),
    ),
    FullText(
        "GPL",
        2900,
        "This General Public License applies to most of the Free Software Foundation's software and to any other"
        " program whose authors commit to using it.",
        ("LGPL",),
    ),
    FullText(
        "LGPL",
        1200,
        "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of"
        " the GNU General Public License, supplemented by the additional permissions listed below.",
        ("GPL",),
    ),
    FullText(
        "LGPL",
        4250,
        "This license, the Lesser General Public License, applies to some specially designated software packages"
        "--typically libraries--of the Free Software Foundation and other authors who decide to use it.",
        ("GPL",),
    ),
    FullText(
        "LGPL",
        4050,
        "This license, the Library General Public License, applies to some specially designated Free Software"
        " Foundation software, and to any other libraries whose authors decide to use it.",
        ("GPL",),
    ),
    FullText(
        "MPL",
        2420,
        '"Contributor" means each individual or legal entity that creates, contributes to the creation of, or owns'
        " Covered Software.",
        ("AGPL", "GPL", "LGPL"),
    ),
    FullText(
        "MPL",
        3660,
        '"Commercial Use" means distribution or otherwise making the Covered Code available to a third party.',
    ),
    FullText(
        "Apache",
        1550,
        '"License" shall mean the terms and conditions for use, reproduction, and distribution as defined by Sections'
        " 1 through 9 of this document.",
    ),
    FullText(
        "BSD",
        170,
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met:",
    ),
    FullText(
        "MIT",
        160,
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction, including without'
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the"
        " Software.",
    ),
    FullText(
        "public-domain",
        980,
        "The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related"
        " Rights (defined below) upon the creator and subsequent owner(s) of an original work of authorship.",
    ),
    *(
        FullText(
            family,
            2400,
            "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and"
            f" conditions of this Creative Commons Attribution{terms} 4.0 International Public License.",
            ("public-domain",),
        )
        for family, terms in zip(
            RELATED_FAMILIES[1], ["-NonCommercial", "-NoDerivatives", "-ShareAlike", ""]
        )
    ),
]

# Additional sentences from the official license texts, summaries and recommended headers.
LICENSE_EXCERPTS = {
    "proprietary": [
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
        "Unauthorized copying of this file is strictly prohibited. Proprietary and confidential.",
    ],
    "CC-BY-NC": ["You may not use the material for commercial purposes."],
    "CC-BY-ND": [
        "If you remix, transform, or build upon the material, you may not distribute the modified material."
    ],
    "CC-BY-SA": [
        "You must distribute your contributions under the same license as the original."
    ],
    "MPL": [
        "If a copy of the MPL was not distributed with this file, You can obtain one at mozilla.org."
    ],
    "Apache": [
        "You may not use this file except in compliance with the License. You may obtain a copy of the License at",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is"
        ' distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND.',
    ],
    "BSD": [
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote"
        " products derived from this software without specific prior written permission.",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the"
        " following disclaimer.",
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction.',
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions"
        " of the Software.",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work is in the public domain.",
        "Dedicated to the public domain.",
    ],
}

# Licenses outside the known families, used to train the unknown class.
_OTHER_LICENSE_NAMES = [
    "Eclipse Public License",
    "Artistic License",
    "zlib License",
    "Boost Software License",
    "ISC License",
]
_NOTICE_TEMPLATES = [
    "Licensed under the {}.",
    "Licensed under {}.",
    "Released under the {}.",
    "This work is licensed under a {} license.",
    "This project is licensed under the terms of the {}.",
    "Distributed under the {}. See LICENSE for details.",
    "Text is available under the {}; additional terms may apply.",
    "Published under a {} licence.",
    "SPDX-License-Identifier: {}",
    "License: {}",
    "Use of this source code is governed by the {}.",
    "This Source Code Form is subject to the terms of the {}.",
    "This program is free software: you can redistribute it and/or modify it under the terms of the {}.",
    "You should have received a copy of the {} along with this program.",
    "Publié sous licence {}.",
    "Lizenziert unter {}.",
    "Publicado bajo licencia {}.",
]
_VERSIONS = [
    "",
    "",
    " 2.0",
    " 3.0",
    " 4.0",
    ", Version 2.0",
    ", version 3",
    " v2.1",
    " 4.0 International",
    " 1.0",
]
# Sentences that share vocabulary with notices but do not grant a license.
_HARD_NEGATIVES = [
    "She studied physics at MIT and later taught there.",
    "Er kam mit dem Zug und ging mit uns unter die Brücke.",
    "The Apache lived in the southwest; an Apache helicopter flew over.",
    "Restart the Apache web server after you upgrade to version 2.0.",
    "He lost his driver's license and is not licensed to drive.",
    "The museum is open to the general public, free of charge.",
    "All seats are reserved, and human rights apply to all.",
    "The prisoner was released under the terms of the treaty.",
    "A creative debate took place in the House of Commons.",
    "The gnu grazes under the trees of the public park.",
    "Please cc me by Friday with a copy of this file.",
    "The program runs on Linux and BSD, and in Mozilla browsers.",
    "This work is distributed over several teams in the same domain.",
    "Permission to land was granted, subject to the weather conditions.",
]
_COMMON_WORDS = (
    "the of and to in a is that it for on was with as be by this at are from or an not you have all any may can if its"
    " de la le les des et un que en el los der die das und mit von"
).split()


def get_family_sentences(family: str) -> list[str]:
    """Return all template sentences quoted from a family's license texts."""
    openings = [text.opening for text in FULL_TEXTS if text.family == family]
    return [
        *openings,
        *LICENSE_EXCERPTS.get(family, []),
        *(RIGHTS_RESERVED_NOTICES if family == "proprietary" else []),
    ]


def generate_labelled_paragraphs(
    samples_per_class: int = 160, seed: int = 0
) -> list[tuple[str, str]]:
    """Generate synthetic (paragraph, label) pairs: notices with or without filler text, and negative examples."""
    rng = random.Random(seed)
    name_tokens = sorted(
        {
            word
            for names in LICENSE_NAMES.values()
            for name in names
            for word in re.split("[ -]", name)[1:]
        }
    )

    def make_word() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=7))

    def make_filler() -> str:
        length = rng.choice([0, 0, 0, 5, 20, 120])
        return " ".join(
            rng.choice(_COMMON_WORDS) if rng.random() < 0.7 else make_word()
            for _ in range(length)
        )

    def make_statement(label: str) -> str:
        if label == NO_LICENSE and rng.random() < 0.3:
            return " ".join(
                f"{rng.choice(_COMMON_WORDS)} {word}"
                for word in rng.choices(name_tokens, k=2)
            )
        if label == NO_LICENSE:
            return rng.choice(
                [
                    *_HARD_NEGATIVES,
                    *(f"{make_word()}{version}." for version in _VERSIONS),
                ]
            )
        if label in LICENSE_NAMES and rng.random() < (
            0.8 if label == "proprietary" else 0.3
        ):
            return rng.choice(get_family_sentences(label))
        names = LICENSE_NAMES.get(label) or [
            *_OTHER_LICENSE_NAMES,
            *(f"{make_word()} {qualifier}License" for qualifier in ("", "", "Public ")),
        ]
        name = rng.choice(names)
        # A long name can appear without a surrounding sentence, as in a title or caption.
        is_standalone = len(re.split("[ -]", name)) > 2 and rng.random() < 0.2
        return ("{}" if is_standalone else rng.choice(_NOTICE_TEMPLATES)).format(
            name + rng.choice(_VERSIONS)
        )

    def make_paragraph(label: str) -> str:
        copyright_line = f"Copyright (c) {rng.randrange(1990, 2030)} {make_word()}."
        headings = [
            "",
            "",
            "",
            "",
            copyright_line,
            f"{copyright_line} All rights reserved.",
        ]
        heading = "" if label == NO_LICENSE else rng.choice(headings)
        return " ".join(
            filter(None, [make_filler(), heading, make_statement(label), make_filler()])
        )

    labels = [*LICENSE_NAMES, *[UNKNOWN] * 2, *[NO_LICENSE] * 6] * samples_per_class
    return [(make_paragraph(label), label) for label in labels]
