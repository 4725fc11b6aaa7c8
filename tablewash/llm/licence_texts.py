"""Training data for the licence classifier: public licence names and passages from their standard texts."""

# Names used in notices for each licence family.
LICENCE_NAMES = {
    "MIT": ["MIT", "the MIT License", "the Expat License"],
    "Apache": [
        "Apache-2.0",
        "the Apache License",
        "the Apache License, Version 2.0",
        "the Apache 2.0 license",
    ],
    "BSD": [
        "BSD-2-Clause",
        "BSD-3-Clause",
        "the BSD License",
        "a BSD-style license",
        "the 3-clause BSD License",
    ],
    "ISC": ["ISC", "the ISC License"],
    "GPL": [
        "GPL-2.0",
        "GPL-3.0",
        "GPLv2",
        "GPLv3",
        "the GNU GPL",
        "the GNU General Public License",
        "the GNU General Public License, version 2",
        "the GNU General Public License, version 3",
    ],
    "LGPL": [
        "LGPL-2.1",
        "LGPL-3.0",
        "the GNU LGPL",
        "the GNU Lesser General Public License, version 3",
    ],
    "AGPL": [
        "AGPL-3.0",
        "AGPLv3",
        "the GNU AGPL",
        "the GNU Affero General Public License, version 3",
    ],
    "MPL": [
        "MPL-2.0",
        "the Mozilla Public License",
        "the Mozilla Public License, v. 2.0",
    ],
    "CC-BY": [
        "CC BY 3.0",
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-SA": [
        "CC BY-SA 3.0",
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC-BY-ND": [
        "CC BY-ND 3.0",
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 License",
    ],
    "CC-BY-NC": [
        "CC BY-NC 3.0",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ],
    "public-domain": ["CC0", "CC0 1.0 Universal", "the Unlicense"],
    "proprietary": ["a proprietary license"],
}

# Fictitious names used as negative examples, so the model learns that notice wording alone does not identify a family.
UNKNOWN_LICENCE_NAMES = [
    "Quorn",
    "Quorn-1.0",
    "the Quorn License",
    "the Quorn Public License",
    "the Quorn License, Version 2.0",
    "a Quorn license",
]

# Common formats for a one-line notice.
NOTICE_FORMATS = [
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under {}.",
    "This work is licensed under {}.",
    "This project is made available under the terms of {}.",
    "Text is available under {}; additional terms may apply.",
    "Use of this source code is governed by {}.",
    "SPDX-License-Identifier: {}",
    "License: {}",
]

_GNU_GRANT = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public "
    "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
    "later version."
)
_GNU_COPY_NOTICE = "You should have received a copy of the GNU {} Public License along with this program."

# Passages from the standard licence texts and headers.
LICENCE_PASSAGES = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the Software.",
    ],
    "Apache": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ],
    "GPL": [_GNU_GRANT.format("General"), _GNU_COPY_NOTICE.format("General")],
    "LGPL": [
        _GNU_GRANT.format("Lesser General"),
        _GNU_COPY_NOTICE.format("Lesser General"),
    ],
    "AGPL": [
        _GNU_GRANT.format("Affero General"),
        _GNU_COPY_NOTICE.format("Affero General"),
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at"
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights.",
    ],
    "proprietary": [
        "All rights reserved.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited. Proprietary and confidential.",
        "No part of this publication may be reproduced, distributed, or transmitted in any form or by any means "
        "without the prior written permission of the publisher.",
    ],
}


def build_notices(names: list[str]) -> list[str]:
    return [
        notice_format.format(name) for name in names for notice_format in NOTICE_FORMATS
    ]


TEMPLATES = {
    family: build_notices(names) + LICENCE_PASSAGES.get(family, [])
    for family, names in LICENCE_NAMES.items()
}
