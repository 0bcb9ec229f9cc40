"""Licence notices and short licence texts that texts are searched for, by SPDX identifier.

Licences with common wording all stand here in full, so that the one that fits best can be told.
"""


def _granted(work: str, name: str, version: str, mark: str = ",") -> str:
    """The notice by which a work is put under a GNU licence or any later version of it."""
    return (f"This {work} is free software{';' if mark == ';' else ':'} you can redistribute it and/or modify it under the terms of "
            f"the GNU {name} as published by the Free Software Foundation{mark} either version {version} of the License, or (at "
            "your option) any later version")


def _only(work: str, name: str, version: str) -> str:
    return (f"This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} version "
            f"{version} as published by the Free Software Foundation")


def _warranty(work: str, name: str) -> str:
    return (f". This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
            f"warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details.")


_GPL, _LGPL, _AGPL = "General Public License", "Lesser General Public License", "Affero General Public License"
_GNU = [(spdx, work, name, version, mark) for spdx, name, version, mark in (
    ("GPL-2.0", _GPL, "2", ";"), ("GPL-3.0", _GPL, "3", ","), ("LGPL-2.0", "Library General Public License", "2", ";"),
    ("LGPL-2.1", _LGPL, "2.1", ";"), ("LGPL-3.0", _LGPL, "3", ","), ("AGPL-3.0", _AGPL, "3", ","))
    for work in (("library", "program") if spdx.startswith("LGPL") else ("program",))]
_GNU_NOTICES = tuple(
    (f"{spdx}-{kind}", text + more)
    for spdx, work, name, version, mark in _GNU
    for kind, text in (("or-later", _granted(work, name, version, mark)), ("only", _only(work, name, version)))
    for more in ("", _warranty(work, name)))

_AS_IS = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, "
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE "
    "OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")
_BSD_2 = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution. ")
_BSD_3 = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission. ")

# Names by which short notices call a licence. With the words before them they have at most six words, which must
# then all agree, or end in a version of two numbers, of which the second may be missing.
_NAMES = {
    "MIT": ("MIT License", "MIT licence"),
    "Apache-2.0": ("Apache License 2.0", "Apache License v2.0", "Apache 2.0"),
    "GPL-2.0-only": ("GPLv2", "GPL v2", "GPL 2.0", "GNU GPLv2", "GNU GPL v2", "GNU General Public License v2.0"),
    "GPL-3.0-only": ("GPLv3", "GPL v3", "GPL 3.0", "GNU GPLv3", "GNU GPL v3", "GNU General Public License v3.0"),
    "LGPL-2.1-only": ("LGPLv2.1", "LGPL v2.1", "LGPL 2.1", "GNU Lesser General Public License v2.1"),
    "LGPL-3.0-only": ("LGPLv3", "LGPL v3", "LGPL 3.0", "GNU LGPLv3", "GNU Lesser General Public License v3.0"),
    "AGPL-3.0-only": ("AGPLv3", "AGPL v3", "AGPL 3.0", "GNU AGPLv3", "GNU Affero General Public License v3.0"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License"),
    "MPL-2.0": ("MPL 2.0", "Mozilla Public License 2.0"),
    "ISC": ("ISC License",),
}
_SHORT_NOTICES = tuple((spdx, f"{lead} {name}") for spdx, names in _NAMES.items() for name in names
                       for lead in ("under the", "terms of the"))

_IDENTIFIERS = (
    "MIT", "MIT-0", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "ISC", "MPL-2.0", "Zlib", "Unlicense", "0BSD", "BSL-1.0",
    "CC0-1.0", "CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-NC-4.0",
    *(f"{name}-{kind}" for name in ("GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0") for kind in ("only", "or-later")))

# How the texts of long licences begin.
_OPENINGS = (
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("Apache-2.0", "TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION 1. Definitions. \"License\" shall mean the terms and "
     "conditions for use, reproduction, and distribution as defined by Sections 1 through 9 of this document."),
    ("GPL-2.0-only", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0-only", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1-only", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0-only", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0-only", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
)

NOTICES = (
    *_GNU_NOTICES, *_SHORT_NOTICES, *_OPENINGS,
    *((name, f"SPDX-License-Identifier: {name}") for name in _IDENTIFIERS),
    ("BSD-2-Clause", _BSD_2), ("BSD-2-Clause", _BSD_2 + _AS_IS),
    ("BSD-3-Clause", _BSD_2 + _BSD_3), ("BSD-3-Clause", _BSD_2 + _BSD_3 + _AS_IS),
    ("AGPL-3.0-only", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("LGPL-3.0-only", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("LGPL-2.1-only", "This work is licensed under the GNU Lesser General Public License, version 2.1"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
     "liable for any damages arising from the use of this software. Permission is granted to anyone to use this software for "
     "any purpose, including commercial applications, and to alter it and redistribute it freely"),
    ("Unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
     "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any "
     "purpose, commercial or non-commercial, and by any means."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
     "granted. THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
     "compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
     "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
     "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
     "to permit persons to whom the Software is furnished to do so"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
     "that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
     "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
     "this work"),
)
