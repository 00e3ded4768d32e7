"""Templates for the licence scanner: public licence texts and their standard notices."""

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "noncommercial",
    "proprietary",
)


class Template(NamedTuple):
    """A licence text or notice. A match must include all `key_words`, which distinguish it from similar licences."""

    license: str
    category: str
    key_words: str
    text: str


_MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
following conditions: The above copyright notice and this permission notice shall be included in all copies
or substantial portions of the Software."""

_ISC_TEXT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies."""

_BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above
copyright notice, this list of conditions and the following disclaimer. Redistributions in binary form must
reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used
to endorse or promote products derived from this software without specific prior written permission."""

_APACHE_TEXT = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at"""

_MOZILLA_TEXT = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at"""

_ZLIB_TEXT = """Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions: The origin
of this software must not be misrepresented; you must not claim that you wrote the original software."""

_BOOST_TEXT = """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the
software and accompanying documentation covered by this license (the "Software") to use, reproduce, display,
distribute, execute, and transmit the Software, and to prepare derivative works of the Software"""

_UNLICENSE_TEXT = (
    "This is free and unencumbered software released into the public domain."
)

_GNU_TEXT = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{name} Public License as published by the Free Software Foundation, either version {version} of the License,
or (at your option) any later version."""

_GNU_NOTICE = "Licensed under the GNU {name} Public License, version {version}."
_GNU_TITLE = "GNU {name} Public License Version {version}, {date}"

_GNU_LICENSES = (
    ("GPL-2.0", "General", "2", "June 1991"),
    ("GPL-3.0", "General", "3", "29 June 2007"),
    ("LGPL-2.1", "Lesser General", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser General", "3", "29 June 2007"),
    ("AGPL-3.0", "Affero General", "3", "19 November 2007"),
)

_CREATIVE_COMMONS_LICENSES = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "no_derivatives"),
    ("BY-NC", "Attribution-NonCommercial", "noncommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "noncommercial"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "noncommercial"),
)

_TEXT_TEMPLATES = (
    Template("MIT", "permissive", "sublicense", _MIT_TEXT),
    Template(
        "MIT", "permissive", "license under mit", "Released under the MIT License."
    ),
    Template("ISC", "permissive", "hereby fee", _ISC_TEXT),
    Template("BSD-2-Clause", "permissive", "redistributions", _BSD_TEXT),
    Template(
        "BSD-3-Clause",
        "permissive",
        "redistributions endorse",
        f"{_BSD_TEXT} {_BSD_THIRD_CLAUSE}",
    ),
    Template(
        "BSD-2-Clause",
        "permissive",
        "bsd 2",
        "Released under the BSD 2-Clause License.",
    ),
    Template(
        "BSD-3-Clause",
        "permissive",
        "bsd 3",
        "Released under the BSD 3-Clause License.",
    ),
    Template("Apache-2.0", "permissive", "apache 2", _APACHE_TEXT),
    Template(
        "Apache-2.0",
        "permissive",
        "apache 2",
        "Licensed under the Apache License, Version 2.0.",
    ),
    Template(
        "Apache-2.0",
        "permissive",
        "apache 2",
        "Apache License Version 2.0, January 2004",
    ),
    Template("Zlib", "permissive", "misrepresented", _ZLIB_TEXT),
    Template("BSL-1.0", "permissive", "hereby transmit", _BOOST_TEXT),
    Template("MPL-2.0", "copyleft", "mozilla 2", _MOZILLA_TEXT),
    Template("Unlicense", "public_domain", "unencumbered", _UNLICENSE_TEXT),
    Template(
        "CC0-1.0",
        "public_domain",
        "cc0",
        "Dedicated to the public domain under CC0 1.0.",
    ),
    Template(
        "All-Rights-Reserved",
        "proprietary",
        "reserved rights all",
        "All rights reserved.",
    ),
    *(
        Template(
            license,
            "copyleft",
            f"gnu {name} {version}",
            text.format(name=name, version=version, date=date),
        )
        for license, name, version, date in _GNU_LICENSES
        for text in (_GNU_TEXT, _GNU_NOTICE, _GNU_TITLE)
    ),
    *(
        Template(f"CC-{code}-4.0", category, keywords, text)
        for code, name, category in _CREATIVE_COMMONS_LICENSES
        for keywords, text in (
            (f"cc {code} 4", f"Licensed under CC {code} 4.0."),
            (
                f"commons {name} 4",
                f"Licensed under a Creative Commons {name} 4.0 International License.",
            ),
        )
    ),
)

# SPDX tags, which source files use to declare their licence.
_SPDX_TAGS = {
    license: Template(
        license, category, f"spdx {license}", f"SPDX-License-Identifier: {license}"
    )
    for license, category, _, _ in _TEXT_TEMPLATES
    if category != "proprietary"
}

TEMPLATES = (*_TEXT_TEMPLATES, *_SPDX_TAGS.values())
