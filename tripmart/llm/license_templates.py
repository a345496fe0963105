"""Text templates for licence detection, keyed by SPDX identifier."""

from __future__ import annotations

RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Licence names as they appear in short notices.
_LICENSE_NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "Apache-2.0": ["Apache License, Version 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "MPL-2.0": ["Mozilla Public License 2.0"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": [
        "CC0 1.0 Universal",
        "Creative Commons Zero 1.0 Public Domain Dedication",
    ],
}
_NOTICE_TEMPLATES = [
    "Licensed under the {}",
    "This work is licensed under the {}",
    "Released under the {}",
]

_GNU_LICENSES = {
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_LICENSES = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]

# The standard headers, titles and grant clauses below are quoted from the published licences.
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {} Public License as published by the Free Software Foundation, either version {}
of the License, or (at your option) any later version."""

_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution. """
_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may
be used to endorse or promote products derived from this software without specific prior written
permission. """
_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and
any express or implied warranties, including, but not limited to, the implied warranties of
merchantability and fitness for a particular purpose are disclaimed. In no event shall the
copyright holder or contributors be liable for any direct, indirect, incidental, special,
exemplary, or consequential damages (including, but not limited to, procurement of substitute goods
or services; loss of use, data, or profits; or business interruption) however caused and on any
theory of liability, whether in contract, strict liability, or tort (including negligence or
otherwise) arising in any way out of the use of this software, even if advised of the possibility
of such damage."""

_LICENSE_TEXTS = {
    "MIT": [
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:"""
    ],
    "ISC": [
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies."""
    ],
    "Apache-2.0": [
        "Apache License Version 2.0, January 2004",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    ],
    "BSD-2-Clause": [_BSD_GRANT + _BSD_DISCLAIMER],
    "BSD-3-Clause": [_BSD_GRANT + _BSD_ENDORSEMENT + _BSD_DISCLAIMER],
    "MPL-2.0": [
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at"""
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    RIGHTS_RESERVED: ["All rights reserved."],
}


def get_standard_templates() -> list[tuple[str, str]]:
    """Return the built-in templates as (licence identifier, template text) pairs."""
    names = dict(_LICENSE_NAMES)
    texts = dict(_LICENSE_TEXTS)
    for spdx_id, (family, version) in _GNU_LICENSES.items():
        title = f"GNU {family} Public License, version {version}"
        names[spdx_id] = [title]
        texts[spdx_id] = [title, _GNU_HEADER.format(family, version)]
    for code in _CC_LICENSES:
        terms = "-".join(_CC_TERMS[term] for term in code.split("-"))
        names[f"CC-{code}-4.0"] = [
            f"CC {code} 4.0",
            f"Creative Commons {terms} 4.0 License",
        ]
    templates = [
        (spdx_id, text) for spdx_id, variants in texts.items() for text in variants
    ]
    for spdx_id, aliases in names.items():
        templates.append((spdx_id, f"SPDX-License-Identifier: {spdx_id}"))
        templates += [
            (spdx_id, notice.format(name))
            for name in aliases
            for notice in _NOTICE_TEMPLATES
        ]
    return templates
