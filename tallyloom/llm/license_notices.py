"""License names, standard wordings, and training templates that declare, negate or only mention a license."""

import random
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

UNKNOWN = "unknown"
PROPRIETARY = "proprietary"


class LicenseFamily(NamedTuple):
    """A license family's ``names``, and the standard ``wordings`` that identify it without naming it."""

    names: tuple[str, ...] = ()
    wordings: tuple[str, ...] = ()


class TrainingExample(NamedTuple):
    """A paragraph labelled with the families it declares. Examples from the same template share ``held_out``."""

    text: str
    families: list[str]
    held_out: bool


# Names, SPDX identifiers and distinctive sentences of public licenses. Numbers are ignored during matching.
LICENSE_FAMILIES = {
    "MIT": LicenseFamily(
        ("MIT", "Expat"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            'associated documentation files (the "Software"), to deal in the Software without restriction',
        ),
    ),
    "ISC": LicenseFamily(
        ("ISC",),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted",
        ),
    ),
    "BSD": LicenseFamily(
        ("BSD", "BSD-3-Clause", "2-Clause BSD", "FreeBSD License"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
            "following disclaimer.",
        ),
    ),
    "Zlib": LicenseFamily(
        ("zlib",),
        (
            "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
            "and to alter it and redistribute it freely",
        ),
    ),
    "Boost": LicenseFamily(("Boost Software License", "BSL-1.0")),
    "PSF": LicenseFamily(("Python Software Foundation License", "PSF")),
    "Artistic": LicenseFamily(("Artistic",)),
    "Apache": LicenseFamily(("Apache",)),
    "MPL": LicenseFamily(("Mozilla Public License", "MPL")),
    "EPL": LicenseFamily(("Eclipse Public License", "EPL")),
    "GPL": LicenseFamily(
        ("GNU General Public License", "General Public License", "GPL", "GPLv3")
    ),
    "LGPL": LicenseFamily(
        (
            "GNU Lesser General Public License",
            "Lesser General Public License",
            "Lesser GPL",
            "LGPL",
            "LGPLv3",
        )
        + ("GNU Library General Public License",)
    ),
    "AGPL": LicenseFamily(
        (
            "GNU Affero General Public License",
            "Affero General Public License",
            "AGPL",
            "AGPLv3",
        )
    ),
    "GFDL": LicenseFamily(("GNU Free Documentation License", "GFDL")),
    "CC-BY": LicenseFamily(("CC BY", "Creative Commons Attribution")),
    "CC-BY-SA": LicenseFamily(("CC BY-SA", "Creative Commons Attribution-ShareAlike")),
    "CC-BY-ND": LicenseFamily(
        ("CC BY-ND", "Creative Commons Attribution-NoDerivatives")
    ),
    "CC-BY-NC": LicenseFamily(
        (
            "CC BY-NC",
            "CC BY-NC-SA",
            "CC BY-NC-ND",
            "Creative Commons Attribution-NonCommercial",
        )
        + ("Creative Commons Attribution-NonCommercial-ShareAlike",)
        + ("Creative Commons Attribution-NonCommercial-NoDerivatives",)
    ),
    "public-domain": LicenseFamily(
        ("CC0", "Creative Commons Zero", "Unlicense"),
        (
            "This is free and unencumbered software released into the public domain.",
            "dedicated to the public domain",
            "placed in the public domain",
            "This work is in the public domain.",
            "Affirmer hereby overtly, fully, permanently, irrevocably and unconditionally waives, abandons",
        ),
    ),
    PROPRIETARY: LicenseFamily(
        wordings=(
            "All rights reserved.",
            "Proprietary and confidential.",
            "Unauthorized copying of this file, via any medium, is strictly prohibited.",
            "No part of this publication may be reproduced",
        )
    ),
}

# Spelling variants to normalize after lowercasing.
SPELLING_REPLACEMENTS = {
    "licenc": "licens",
    "cc0": "cczero",
    "share alike": "sharealike",
    "non-commercial": "noncommercial",
    "noderivs": "noderivatives",
}

# Licenses outside the listed families, used as negatives so the model does not predict a family from context alone.
OTHER_LICENSE_NAMES = (
    "CDDL",
    "EUPL",
    "WTFPL",
    "Open Font",
    "Server Side Public",
    "Business Source",
    "Elastic",
    "a commercial",
)

NAME_TEMPLATES = (
    "{}",
    "{}-2.0",
    "the {} License",
    "the {} License, Version 2.0",
    "{} or later",
    "a {} style license",
)

# The templates below are synthetic, modelled on real notices.
STATEMENT_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
    "This project is open source and licensed under the terms of {}.",
    "This software is distributed under the terms of {}.",
    "Distributed under {}. See LICENSE for more information.",
    "Text is available under {}; additional terms may apply.",
    "This program and the accompanying materials are made available under the terms of {}",
    "The data are published under {}.",
    "The code in this repository is provided under {}.",
    "You may use and share these files under the terms of {}.",
    "This program is free software: you can redistribute it and/or modify it under the terms of {}",
    "This library is free software; you can redistribute it and/or modify it under the terms of {}",
    "Permission is granted to copy, distribute and/or modify this document under the terms of {}",
    "The foundation licenses this file to you under {}",
    "This Source Code Form is subject to the terms of {}.",
    "The contents of this file are subject to {}",
    "Use of this source code is governed by {} that can be found in the LICENSE file.",
    "The whole package is covered by {}.",
    "SPDX-License-Identifier: {}",
    "License: {}",
    "The license of this package is {}.",
    "This library is {} licensed.",
)
NEGATIVE_TEMPLATES = (
    "This software is not licensed under {}.",
    "The pictures are not released under {}.",
    "It is no longer available under {}.",
    "These files may not be distributed under {}.",
    "The logo isn't covered by {}.",
    "This code is not subject to {}.",
    "The first edition was formerly published under {}.",
    "Can I link to a library that is licensed under {}?",
    "Our terms are compatible with {}.",
    "What is the difference between this and {}?",
    "Many companies avoid {} in their products.",
    "She gave a talk about {} at the conference.",
    "They studied at {}.",
    "The server runs under {}.",
    # Sentences from license texts that refer to other licenses.
    "Some other Free Software Foundation software is covered by {} instead.",
    "Most GNU software, including some libraries, is covered by the ordinary {}.",
    "If this is what you want to do, use {} instead of this License.",
    "You have permission to link or combine any covered work with a work licensed under version 3 of {} into a single "
    "combined work, and to convey the resulting work.",
    "You may opt to apply the terms of the ordinary {} instead of this License to a given copy of the Library.",
    '"Secondary License" means either {}, or any later versions of those licenses.',
)
# Boilerplate that appears alongside many license notices but names no license.
BOILERPLATE_SENTENCES = (
    "Copyright (c) the authors and contributors.",
    '(the "License"); you may not use this file except in compliance with the License.',
    "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later "
    "version.",
    "You may obtain a copy of the License at http://www.example.org/licenses/",
    "If a copy of the license was not distributed with this file, You can obtain one online.",
    "See the NOTICE file distributed with this work for additional information regarding copyright ownership.",
    'The software is provided "as is", without warranty of any kind, express or implied.',
    "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY.",
    "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
    "copies of the Software, subject to the following conditions:",
    "Do not edit this file. Some parts of the library are generated by other software.",
)
HARD_NEGATIVES = (
    "A license is required to fish here.",
    "The meeting is open to the general public.",
    "All seats are reserved.",
    "All people have equal rights.",
    "Some rights reserved.",
    "Version 2.0 was released under pressure.",
    "The commons are a creative place to work.",
    "The domain is not public.",
    "This work is not in the public domain.",
    "Permission was granted to enter the building free of charge.",
)

HELD_OUT_PHRASES = 5
MENTIONS_PER_PHRASE = 3


def generate_examples(
    families: Mapping[str, LicenseFamily] = LICENSE_FAMILIES,
) -> Iterator[TrainingExample]:
    """Generate training examples from templates with one or two names, titles and wordings, often with boilerplate."""
    rng = random.Random(0)
    labelled_names = [
        ([family], spec.names) for family, spec in families.items() if spec.names
    ] + [([], OTHER_LICENSE_NAMES)]

    def format_name(names: tuple[str, ...], index: int) -> str:
        return (
            rng.choice(NAME_TEMPLATES)
            .format(names[index % len(names)])
            .replace("License License", "License")
        )

    def add_boilerplate(text: str) -> str:
        return " ".join(
            [text, *rng.sample(BOILERPLATE_SENTENCES, rng.choice([0, 0, 1, 2]))]
        )

    for i, template in enumerate(STATEMENT_TEMPLATES + NEGATIVE_TEMPLATES):
        held_out = zlib.crc32(template.encode()) % HELD_OUT_PHRASES == 0
        is_positive = template in STATEMENT_TEMPLATES
        for labels, names in labelled_names:
            for j in range(i * MENTIONS_PER_PHRASE, (i + 1) * MENTIONS_PER_PHRASE):
                yield TrainingExample(
                    add_boilerplate(template.format(format_name(names, j))),
                    labels * is_positive,
                    held_out,
                )
            other_labels, other_names = rng.choice(labelled_names)
            name_pair = f"{format_name(names, i)} {rng.choice(['or', 'and'])} {format_name(other_names, i)}"
            yield TrainingExample(
                template.format(name_pair),
                (labels + other_labels) * is_positive,
                held_out,
            )
    for labels, names in labelled_names:
        for title in (f"{name.removesuffix(' License')} License" for name in names):
            for heading in (
                title,
                f"The {title}",
                f"{title} Version 2, June 1991",
                f"{title} Copyright (c) 2020",
            ):
                yield TrainingExample(heading, labels, False)
    labelled_wordings = [
        (wording, [family])
        for family, spec in families.items()
        for wording in spec.wordings
    ]
    for text, labels in [*labelled_wordings, *((text, []) for text in HARD_NEGATIVES)]:
        yield from (
            TrainingExample(f"{text} {suffix}", labels, False)
            for suffix in ("", "", *BOILERPLATE_SENTENCES)
        )
        for other_labels, names in rng.choices(labelled_names, k=MENTIONS_PER_PHRASE):
            yield TrainingExample(
                f"{text} {rng.choice(STATEMENT_TEMPLATES[:3]).format(format_name(names, 0))}",
                labels + other_labels,
                False,
            )
        for other_text, other_labels in (
            labelled_wordings if labels == [PROPRIETARY] else []
        ):
            yield TrainingExample(f"{text} {other_text}", labels + other_labels, False)
