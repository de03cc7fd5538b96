"""Texts by which documents state their license, by SPDX identifier and form.

The phrase in braces tells a license from those with nearly the same text, by name, version or clause.
Short licenses are here in full, long ones with the passage they open with.
"""

_SPDX = ["0BSD", "AGPL-3.0", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0", "CC0-1.0", "CC-BY-4.0", "CC-BY-NC-4.0",
         "CC-BY-SA-4.0", "EPL-2.0", "GPL-2.0", "GPL-3.0", "ISC", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-2.0", "Unlicense", "Zlib"]
_CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
                     "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                     "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
#: Identifier, name and version in headers, and the line under the title of the full text.
_GNU = [("GPL-2.0", "General", "2", "Version 2, June 1991"), ("GPL-3.0", "General", "3", "Version 3, 29 June 2007"),
        ("LGPL-2.1", "Lesser General", "2.1", "Version 2.1, February 1999"),
        ("LGPL-3.0", "Lesser General", "3", "Version 3, 29 June 2007"),
        ("AGPL-3.0", "Affero General", "3", "Version 3, 19 November 2007")]

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the"""
_BSD_NAMES = """the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission. This software is provided"""
_BSD_DISCLAIMER = """by the copyright holders and contributors "as is" and any express or implied warranties, including,
but not limited to, the implied warranties of merchantability and fitness for a particular purpose are disclaimed.
In no event shall the copyright holder or contributors be liable for any direct, indirect, incidental, special,
exemplary, or consequential damages (including, but not limited to, procurement of substitute goods or services;
loss of use, data, or profits; or business interruption) however caused and on any theory of liability, whether in
contract, strict liability, or tort (including negligence or otherwise) arising in any way out of the use of this
software, even if advised of the possibility of such damage."""

NOTICES = {
    "Apache-2.0": "Licensed under the {Apache License, Version 2.0}.",
    "Apache-2.0 (full text)": "{Apache License Version 2.0, January 2004} http://www.apache.org/licenses/ "
                              "TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION",
    "MIT": "Released under the {MIT License}.",
    "MIT (permission notice)": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), {to deal in the Software without restriction}, "
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"),
    "BSD-2-Clause (full text)": f"{_BSD_CONDITIONS} {{distribution. This software is provided}} {_BSD_DISCLAIMER}",
    "BSD-3-Clause (full text)": f"{_BSD_CONDITIONS} {{distribution. 3. Neither the name of}} {_BSD_NAMES} {_BSD_DISCLAIMER}",
    "BSD-3-Clause (full text, no numbers)": f"{_BSD_CONDITIONS} {{distribution. Neither the name of}} {_BSD_NAMES} {_BSD_DISCLAIMER}",
    "ISC (full text)": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, {provided that the above copyright notice and this permission notice appear in all copies}. The software "
        "is provided \"as is\" and the author disclaims all warranties with regard to this software"),
    "MPL-2.0 (file header)": (
        "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    "MPL-2.0 (full text)": "{Mozilla Public License Version 2.0} 1. Definitions 1.1. \"Contributor\" means each individual or "
                           "legal entity that creates, contributes to the creation of, or owns Covered Software.",
    **{f"{name} (SPDX line)": f"{{SPDX-License-Identifier: {name}}}" for name in _SPDX},
}
for _id, _name in {"Apache-2.0": "Apache License 2.0", "BSD": "BSD License", "BSD-2-Clause": "BSD 2-Clause License",
                   "BSD-3-Clause": "BSD 3-Clause License", "ISC": "ISC License", "MPL-2.0": "Mozilla Public License 2.0"}.items():
    NOTICES[f"{_id} (by name)"] = f"Released under the {{{_name}}}."
for _code, _name in _CREATIVE_COMMONS.items():
    NOTICES[f"CC-{_code}-4.0"] = f"Licensed under {{CC {_code} 4.0}}."
    NOTICES[f"CC-{_code}-4.0 (by name)"] = f"This work is licensed under a {{Creative Commons {_name} 4.0}} International License."
for _id, _name, _version, _dated in _GNU:
    _title = f"GNU {_name} Public License"
    NOTICES[_id] = f"This work is licensed under the {{{_title}, version {_version}}}."
    NOTICES[f"{_id} (file header)"] = (
        f"you can redistribute it and/or modify it under the terms of the {{{_title} as published by the Free Software "
        f"Foundation, either version {_version} of the License}}, or (at your option) any later version.")
    NOTICES[f"{_id} (full text)"] = (
        f"{{{_title} {_dated}}} Copyright (C) Free Software Foundation, Inc. Everyone is permitted to copy and distribute "
        "verbatim copies of this license document, but changing it is not allowed.")
