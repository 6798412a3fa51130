"""Reference texts used to train the licence classifier and to verify its predicted families."""

from collections.abc import Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class LicenceFamily:
    """A licence family, with the ``names`` used in grant statements and its standalone ``notices``."""

    family: str
    names: Sequence[str]
    notices: Sequence[str] = ()


# Public licences, with their common names and excerpts from their standard notices.
FAMILIES = (
    LicenceFamily(
        "MIT",
        ["MIT License", "MIT", "Expat License"],
        [
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
            " software and associated documentation files (the Software), to deal in the Software"
            " without restriction",
        ],
    ),
    LicenceFamily(
        "Apache",
        [
            "Apache License, Version 2.0",
            "Apache License",
            "Apache Software License",
            "Apache-2.0",
        ],
        [
            "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
        ],
    ),
    LicenceFamily(
        "BSD",
        ["BSD License", "BSD-3-Clause", "BSD 2-Clause License", "BSD-style license"],
        [
            "Redistribution and use in source and binary forms, with or without modification, are"
            " permitted provided that the following conditions are met",
        ],
    ),
    LicenceFamily(
        "ISC",
        ["ISC License", "ISC"],
        [
            "Permission to use, copy, modify, and/or distribute this software for any purpose with"
            " or without fee is hereby granted",
        ],
    ),
    LicenceFamily(
        "GPL",
        [
            "GNU General Public License",
            "GNU GPL",
            "GPL-2.0",
            "GPL-3.0",
            "GPLv2",
            "GPLv3",
        ],
    ),
    LicenceFamily(
        "LGPL",
        [
            "GNU Lesser General Public License",
            "GNU Library General Public License",
            "LGPL-2.1",
        ],
    ),
    LicenceFamily("AGPL", ["GNU Affero General Public License", "AGPL-3.0", "AGPLv3"]),
    LicenceFamily("GFDL", ["GNU Free Documentation License", "GFDL-1.3"]),
    LicenceFamily("MPL", ["Mozilla Public License", "MPL-2.0"]),
    LicenceFamily("EPL", ["Eclipse Public License", "EPL-2.0"]),
    LicenceFamily(
        "CC-BY",
        ["CC BY 4.0", "CC BY 3.0", "Creative Commons Attribution 4.0 International"],
    ),
    LicenceFamily("CC-BY-SA", ["CC BY-SA", "Creative Commons Attribution-ShareAlike"]),
    LicenceFamily(
        "CC-BY-ND", ["CC BY-ND", "Creative Commons Attribution-NoDerivatives"]
    ),
    LicenceFamily(
        "CC-BY-NC",
        [
            "CC BY-NC",
            "CC BY-NC-SA",
            "CC BY-NC-ND",
            "Creative Commons Attribution-NonCommercial",
        ],
    ),
    LicenceFamily(
        "public-domain",
        ["CC0", "Creative Commons Zero", "Unlicense"],
        [
            "This is free and unencumbered software released into the public domain",
            "This work is dedicated to the public domain",
        ],
    ),
    LicenceFamily(
        "proprietary",
        [],
        [
            "All rights reserved",
            "No part of this publication may be reproduced without prior written permission",
            "Unauthorized copying of this file, via any medium, is strictly prohibited",
        ],
    ),
)

# Templates for granting a licence by name, and suffixes that may follow the name.
GRANT_TEMPLATES = (
    "Licensed under {}",
    "Licensed under the {}",
    "Released under the {}",
    "Distributed under the terms of the {}",
    "This work is licensed under a {}",
    "This work is licensed under the {}",
    "This project is made available under the {}",
    "Text is available under {}",
    "Use of this source code is governed by the {}",
    "This Source Code Form is subject to the terms of the {}",
    "This program is free software: you can redistribute it and/or modify it under the terms of"
    " the {} as published by the Free Software Foundation",
    "SPDX-License-Identifier: {}",
    "License: {}",
    "Licence: {}",
)
GRANT_SUFFIXES = (
    "",
    "",
    " license",
    " 4.0",
    " 3.0",
    ", version 2",
    ", version 3",
    " or later",
)

# Sentences that use licence vocabulary but do not grant a licence.
HARD_NEGATIVES = (
    "She studied at MIT and now teaches the general public",
    "The Apache server released a new version of the software",
    "He lost his driving license and was released under supervision",
    "The shop is licensed to sell wine",
    "The GNU project and the Mozilla foundation publish free software",
    "The eclipse was visible to the public",
    "All seats are reserved, and all people have rights",
    "The House of Commons praised this creative work",
    "You need permission to copy this file to any public domain name server",
    "The terms of the treaty were published under the old government",
    "The source code of this program runs on BSD without modification",
    "Please cc me by mail",
    "Entry is free of charge to any person under the age of ten",
)
