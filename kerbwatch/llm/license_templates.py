"""Licence names and standard notice text used as templates for licence detection."""

# Name variants for each licence family, including SPDX identifiers.
LICENSE_NAMES = {
    "MIT": ("the MIT License", "the MIT Licence", "the Expat License", "MIT"),
    "Apache": (
        "the Apache License",
        "the Apache License, Version 2.0",
        "the Apache Software License",
        "Apache-2.0",
    ),
    "BSD": ("the BSD License", "a BSD-style license", "BSD-2-Clause", "BSD-3-Clause"),
    "GPL": (
        "the GNU General Public License",
        "the GNU General Public License, version 2",
        "the GNU GPL",
        "GPLv3",
        "GPL-2.0-only",
        "GPL-3.0-or-later",
    ),
    "LGPL": (
        "the GNU Lesser General Public License",
        "the GNU Library General Public License",
        "the GNU LGPL",
        "LGPL-2.1",
        "LGPL-3.0-or-later",
    ),
    "AGPL": (
        "the GNU Affero General Public License",
        "the GNU AGPL",
        "AGPLv3",
        "AGPL-3.0",
    ),
    "MPL": (
        "the Mozilla Public License",
        "the Mozilla Public License, v. 2.0",
        "MPL-2.0",
    ),
    "CC-BY": (
        "a Creative Commons Attribution 4.0 International License",
        "the Creative Commons Attribution License",
        "CC BY 3.0",
        "CC-BY-4.0",
    ),
    "CC-BY-SA": (
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
        "the Creative Commons Attribution-Share Alike License",
        "CC BY-SA 3.0",
        "CC-BY-SA-4.0",
    ),
    "CC-BY-NC": (
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
        "the Creative Commons Attribution-NonCommercial-ShareAlike License",
        "CC BY-NC-SA 3.0",
        "CC BY-NC-ND 3.0",
        "CC-BY-NC-4.0",
    ),
    "CC-BY-ND": (
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
        "the Creative Commons Attribution-NoDerivs License",
        "CC BY-ND 3.0",
        "CC-BY-ND-4.0",
    ),
    "public-domain": (
        "the Unlicense",
        "CC0 1.0 Universal",
        "the CC0 Public Domain Dedication",
    ),
    "proprietary": ("a proprietary license",),
}

# Licence declaration templates, formatted with a licence name.
PHRASINGS = (
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under the terms of {}.",
    "This work is licensed under {}.",
    "Content is available under {}.",
    "Use of this source code is governed by {}.",
    "SPDX-License-Identifier: {}",
    "License: {}",
)

# Excerpts from the licence texts and their standard headers.
NOTICES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        "The above copyright notice and this permission notice shall be included in all copies "
        "or substantial portions of the Software.",
    ),
    "Apache": (
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under "
        'the License is distributed on an "AS IS" BASIS',
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer.",
    ),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
        "You should have received a copy of the GNU General Public License",
    ),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation",
        "You should have received a copy of the GNU Lesser General Public License",
    ),
    "AGPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Affero General Public License as published by the Free Software Foundation",
        "You should have received a copy of the GNU Affero General Public License",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "If a copy of the MPL was not distributed with this file, You can obtain one",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
        "This work is in the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
        "Proprietary and confidential.",
        "No part of this publication may be reproduced without prior written permission.",
    ),
}

# Synthetic sentences that share vocabulary with licence notices but declare no known licence.
HARD_NEGATIVES = (
    "The cabbie lost a license under the new rules.",
    "The pub is licensed under the local act to sell drinks.",
    "The prisoner was released under the terms of an amnesty.",
    "The album was released under another name.",
    "She studied at MIT, and her work there is well known.",
    "Das ist mit der Zeit besser geworden.",
    "The Apache lived in the south-west of the continent.",
    "The Apache server was updated to version 2.0.",
    "The gnu is an antelope that the general public rarely sees.",
    "All seats are reserved, and all rights of way are marked.",
    "Human rights are not reserved for a few.",
    "Put the team in CC by Friday.",
    "The commons are a creative place for the public.",
    "The domain of this function is free of gaps.",
    "Permission to park is granted free of charge to any resident.",
    "This software is distributed with its source code and documentation files.",
    "Mozilla published a new version of the browser.",
    *(
        phrasing.format(name)
        for phrasing in PHRASINGS
        for name in (
            "the Harbour License",
            "a separate agreement",
            "the Town Public License 1.0",
        )
    ),
)


def templates() -> list[tuple[str, str]]:
    """Return all (family, text) templates that paragraphs are matched against."""
    declarations = [
        (family, phrasing.format(name))
        for family, names in LICENSE_NAMES.items()
        for name in names
        for phrasing in PHRASINGS
    ]
    return declarations + [
        (family, text) for family, texts in NOTICES.items() for text in texts
    ]
