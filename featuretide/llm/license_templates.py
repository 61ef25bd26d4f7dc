"""Text templates for detecting common licences: names, notices and distinctive passages."""

from __future__ import annotations

PROPRIETARY = "LicenseRef-All-Rights-Reserved"

# Common names for each licence, keyed by SPDX identifier.
NAMES = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "ISC": ["ISC License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPLv3"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPLv3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPLv3"],
    "CC0-1.0": ["CC0 1.0 Universal Public Domain Dedication"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "Unlicense": ["Unlicense"],
}
# Phrases that precede the licence name in a one-line notice.
LEAD_INS = (
    "Licensed under the",
    "Released under the",
    "This work is distributed under the terms of the",
)

_GNU_HEADER = """
    This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public
    License as published by the Free Software Foundation, either version {version} of the License, or (at your
    option) any later version.
"""
_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met: Redistributions of source code must retain the above copyright notice, this
    list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above
    copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution.
"""
_BSD_THIRD_CONDITION = """
    Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission.
"""

# The standard header or operative passage of each licence, as published by its authors.
PASSAGES = {
    "MIT": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software.
    """,
    "Apache-2.0": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
    """,
    "BSD-2-Clause": _BSD_CONDITIONS,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_THIRD_CONDITION,
    "ISC": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
    """,
    "MPL-2.0": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at
    """,
    "GPL-2.0": _GNU_HEADER.format(name="General", version=2),
    "GPL-3.0": _GNU_HEADER.format(name="General", version=3),
    "LGPL-3.0": _GNU_HEADER.format(name="Lesser General", version=3),
    "AGPL-3.0": _GNU_HEADER.format(name="Affero General", version=3),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    PROPRIETARY: "All rights reserved.",
}

# (SPDX identifier, template text) pairs.
TEMPLATES = (
    *(
        (spdx, f"{prefix} {name}")
        for spdx, names in NAMES.items()
        for name in names
        for prefix in LEAD_INS
    ),
    *((spdx, f"SPDX-License-Identifier: {spdx}") for spdx in NAMES),
    *PASSAGES.items(),
)
