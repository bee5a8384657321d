"""Licence notices, file headers and whole texts by SPDX identifier; the texts lie beside this file."""

from __future__ import annotations

from importlib.resources import files

_GNU = {
    "GPL": ("General Public License", ["1.0", "2.0", "3.0"]),
    "LGPL": ("Lesser General Public License", ["2.1", "3.0"]),
    "AGPL": ("Affero General Public License", ["3.0"]),
}
_GNU_HEADER = """This program is free software; you can redistribute it and/or modify it under the terms of the
GNU {name} as published by the Free Software Foundation; either version {version} of the License, or (at your option)
any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details."""
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
governing permissions and limitations under the License."""
_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""
_CREATIVE_COMMONS = {"BY": "Attribution", "BY-NC": "Attribution-NonCommercial", "BY-SA": "Attribution-ShareAlike"}


def templates() -> dict[str, list[str]]:
    """Every template of each licence."""
    found = {
        "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "Apache License Version 2.0, January 2004", _APACHE_HEADER],
        "BSD-3-Clause": ["BSD 3-Clause License", "Use of this source code is governed by a BSD-style license"],
        "BSD-2-Clause": ["BSD 2-Clause License"],
        "MIT": ["Released under the MIT License", "The MIT License (MIT)"],
        "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", _MPL_HEADER],
    }
    for kind, name in _CREATIVE_COMMONS.items():
        for version in ("3.0", "4.0"):
            whole = f"{name} {version} {'International' if version == '4.0' else 'Unported'} License"
            found[f"CC-{kind}-{version}"] = [f"Licensed under CC {kind} {version}", f"Creative Commons {whole}"]
    for short, (name, versions) in _GNU.items():
        for version in versions:
            number = version.removesuffix(".0")
            found[f"{short}-{version}"] = [
                f"This work is licensed under the GNU {name}, version {number}", f"GNU {name} Version {number}",
                _GNU_HEADER.format(name=name, version=number),
            ]
    found["GPL-3.0"].append("GNU General Public License Version 3, 29 June 2007")
    for file in files(__name__).iterdir():
        if file.name.endswith(".txt"):
            found.setdefault(file.name.removesuffix(".txt"), []).append(file.read_text(encoding="utf-8"))
    return found
