"""Wordings by which texts state their license, as (label, wording).

Copyright lines with names and years are left out. Wordings of Creative Commons licenses are made
from their parts.
"""

from __future__ import annotations

NOTICES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Licensed under the MIT License"),
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
    associated documentation files (the "Software"), to deal in the Software without restriction, including
    without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
    copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
    following conditions: The above copyright notice and this permission notice shall be included in all copies
    or substantial portions of the Software."""),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", """you may not use this file except in compliance with the License. You may obtain a copy of the License at
    http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software
    distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
    either express or implied. See the License for the specific language governing permissions and limitations
    under the License."""),
    ("gpl", "licensed under the GNU General Public License"),
    ("gpl", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
    Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
    option) any later version."""),
    ("lgpl", "licensed under the GNU Lesser General Public License"),
    ("lgpl", """This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser
    General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at
    your option) any later version."""),
    ("agpl", "licensed under the GNU Affero General Public License"),
    ("mpl", "licensed under the Mozilla Public License"),
    ("mpl", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
    was not distributed with this file, You can obtain one at"""),
    ("bsd", "Licensed under the BSD License"),
    ("bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met: Redistributions of source code must retain the above copyright notice, this
    list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above
    copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""),
    ("isc", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
    granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
]

_PARTS = {"by": "Attribution", "nc": "NonCommercial", "nd": "NoDerivatives", "sa": "ShareAlike"}


def all_notices() -> list[tuple[str, str]]:
    out = list(NOTICES)
    for parts in (["by"], ["by", "sa"], ["by", "nd"], ["by", "nc"], ["by", "nc", "sa"], ["by", "nc", "nd"]):
        short, names = " ".join(parts), " ".join(_PARTS[p] for p in parts)
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            out.append((f"cc-{'-'.join(parts)}", f"licensed under CC {short} {version}"))
            out.append((f"cc-{'-'.join(parts)}", f"licensed under a Creative Commons {names} {version}"))
    return [*out, ("cc0", "Creative Commons CC0 1.0 Universal")]
