"""Wordings by which licences are recognised: notices, file headers, titles and short licences in full."""

_GRANT = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
_SOURCE = "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
_BINARY = (
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution."
)
_NAMES = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
    "from this software without specific prior written permission."
)
_BSD_WARRANTY = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, '
    "BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT "
    "SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL "
    "DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS "
    "INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE "
    "OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
    '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
    "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do "
    "so, subject to the following conditions:"
)
_ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided "
    "that the above copyright notice and this permission notice appear in all copies."
)


def _gnu(name: str, title: str, version: str, date: str) -> list[tuple[str, str]]:
    """Header of a file, and title of the licence, for a licence of the GNU family."""
    return [
        (
            name,
            f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {title} as published by "
            f"the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
        ),
        (name, f"GNU {title} Version {version}, {date}"),
    ]


_PLAIN = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MIT", _MIT_GRANT),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at",
    ),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This program is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    *_gnu("GPL-1.0", "General Public License", "1", "February 1989"),
    *_gnu("GPL-2.0", "General Public License", "2", "June 1991"),
    *_gnu("GPL-3.0", "General Public License", "3", "29 June 2007"),
    *_gnu("LGPL-2.0", "Library General Public License", "2", "June 1991"),
    *_gnu("LGPL-2.1", "Lesser General Public License", "2.1", "February 1999"),
    *_gnu("LGPL-3.0", "Lesser General Public License", "3", "29 June 2007"),
    *_gnu("AGPL-3.0", "Affero General Public License", "3", "19 November 2007"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-3-Clause", " ".join([_GRANT, _SOURCE, _BINARY, _NAMES, _BSD_WARRANTY])),
    ("BSD-2-Clause", " ".join([_GRANT, _SOURCE, _BINARY, _BSD_WARRANTY])),
    ("ISC", _ISC_GRANT),
    (
        "MPL-1.1",
        'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use this file except '
        "in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/",
    ),
    ("MPL-1.1", "Mozilla Public License Version 1.1"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
        "with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]

#: Licence and wording.  The short form of the SPDX standard exists for each licence.
WORDINGS = _PLAIN + [
    (name, f"SPDX-License-Identifier: {name}{suffix}")
    for name in sorted({name for name, _ in _PLAIN})
    for suffix in (("-only", "-or-later", "") if "GPL" in name else ("",))
]
