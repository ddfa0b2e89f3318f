"""License texts and notices, keyed by SPDX identifier."""

from __future__ import annotations

# Names commonly used to cite each license.
_LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GNU GPL v2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GNU GPL v3"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "GFDL-1.3": ["the GNU Free Documentation License, version 1.3"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ],
    **{
        f"CC-BY-{code}-4.0": [
            f"CC BY-{code} 4.0",
            f"a Creative Commons Attribution-{terms} 4.0 International License",
        ]
        for code, terms in {
            "SA": "ShareAlike",
            "ND": "NoDerivatives",
            "NC": "NonCommercial",
            "NC-SA": "NonCommercial-ShareAlike",
            "NC-ND": "NonCommercial-NoDerivatives",
        }.items()
    },
}
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
)

_BSD_TERMS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain
    the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution.
"""
_BSD_ENDORSEMENT = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission.
"""
_BSD_DISCLAIMER = """
    This software is provided by the copyright holders and contributors "as is" and any express or
    implied warranties, including, but not limited to, the implied warranties of merchantability
    and fitness for a particular purpose are disclaimed. In no event shall the copyright holder or
    contributors be liable for any direct, indirect, incidental, special, exemplary, or
    consequential damages (including, but not limited to, procurement of substitute goods or
    services; loss of use, data, or profits; or business interruption) however caused and on any
    theory of liability, whether in contract, strict liability, or tort (including negligence or
    otherwise) arising in any way out of the use of this software, even if advised of the
    possibility of such damage.
"""
_MIT_GRANT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions:
"""
_MIT_CONDITIONS = """
    The above copyright notice and this permission notice shall be included in all copies or
    substantial portions of the Software. The software is provided "as is", without warranty of any
    kind, express or implied, including but not limited to the warranties of merchantability,
    fitness for a particular purpose and noninfringement. In no event shall the authors or
    copyright holders be liable for any claim, damages or other liability, whether in an action of
    contract, tort or otherwise, arising from, out of or in connection with the software or the use
    or other dealings in the software.
"""
_ISC_GRANT = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or
    without fee is hereby granted, provided that the above copyright notice and this permission
    notice appear in all copies.
"""
_APACHE_NOTICE = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
    except in compliance with the License.
"""
_APACHE_GRANT = """
    Grant of Copyright License. Subject to the terms and conditions of this License, each
    Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free,
    irrevocable copyright license to reproduce, prepare Derivative Works of, publicly display,
    publicly perform, sublicense, and distribute the Work and such Derivative Works in Source or
    Object form.
"""
_MPL_NOTICE = """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
    of the MPL was not distributed with this file, You can obtain one at
    https://mozilla.org/MPL/2.0/.
"""
_GNU_NOTICE = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    GNU {} Public License as published by the Free Software Foundation, either version {} of the
    License, or (at your option) any later version.
"""

TEMPLATES: tuple[tuple[str, str], ...] = (
    ("MIT", _MIT_GRANT),
    ("MIT", _MIT_GRANT + _MIT_CONDITIONS),
    ("ISC", _ISC_GRANT),
    ("0BSD", _ISC_GRANT.partition(", provided")[0]),
    ("BSD-2-Clause", _BSD_TERMS + _BSD_DISCLAIMER),
    ("BSD-3-Clause", _BSD_TERMS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER),
    ("BSD-3-Clause", _BSD_ENDORSEMENT),
    ("Apache-2.0", _APACHE_NOTICE),
    ("Apache-2.0", _APACHE_GRANT),
    ("MPL-2.0", _MPL_NOTICE),
    ("GPL-2.0", _GNU_NOTICE.format("General", "2")),
    ("GPL-3.0", _GNU_NOTICE.format("General", "3")),
    ("LGPL-2.1", _GNU_NOTICE.format("Lesser General", "2.1")),
    ("LGPL-3.0", _GNU_NOTICE.format("Lesser General", "3")),
    ("AGPL-3.0", _GNU_NOTICE.format("Affero General", "3")),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    *((spdx_id, f"SPDX-License-Identifier: {spdx_id}") for spdx_id in _LICENSE_NAMES),
    *(
        (spdx_id, f"{prefix} {name}")
        for spdx_id, names in _LICENSE_NAMES.items()
        for name in names
        for prefix in _NOTICE_PREFIXES
    ),
)
