"""Wordings of common licence notices, by SPDX identifier.

Words in braces tell a licence from its relatives: its name, kind and version.  A notice has to have them all.
"""

BSD_CLAUSES = [
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met: Redistributions of source code must retain the above copyright "
    "notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce "
    "the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or "
    "other materials provided with the distribution.",
    "All {advertising} materials mentioning features or use of this software must display the following "
    "acknowledgement: This product includes software developed by the organization.",
    "Neither the name of the copyright holder nor the names of its contributors may be used to {endorse} or promote "
    "products derived from this software without specific prior written permission.",
]

LICENSES = {
    "MIT": [
        "Released under the {MIT} License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included in all "
        "copies or substantial portions of the Software.",
    ],
    "Apache-2.0": [
        "Licensed under the {Apache} License, Version {2.0}.",
        "Licensed under the {Apache} License, Version {2.0} (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD-2-Clause": [BSD_CLAUSES[0]],
    "BSD-3-Clause": [f"{BSD_CLAUSES[0]} {BSD_CLAUSES[2]}"],
    "BSD-4-Clause": [" ".join(BSD_CLAUSES)],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the {Mozilla} Public License, v. {2.0}. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ],
}

# Relatives share their wordings, so that a notice always has most words in common with its own licence.
for _id, _kind, _version in [
        ("GPL-2.0", "{General}", "2"), ("GPL-3.0", "{General}", "3"), ("LGPL-2.0", "{Library General}", "2"),
        ("LGPL-2.1", "{Lesser General}", "2.1"), ("LGPL-3.0", "{Lesser General}", "3"),
        ("AGPL-3.0", "{Affero General}", "3")]:
    _terms = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
              f"{_kind} Public License")
    LICENSES[_id] = [
        f"This work is licensed under the GNU {_kind} Public License, version {{{_version}}}.",
        f"{_terms} as published by the Free Software Foundation, either version {{{_version}}} of the License, or (at "
        "your option) any later version.",
        f"{_terms} version {{{_version}}} as published by the Free Software Foundation.",
    ]

for _version, _scope in [("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic")]:
    for _id, _kind in [
            ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
            ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
            ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]:
        LICENSES[f"CC-{_id}-{_version}"] = [
            f"Licensed under {{CC {_id} {_version}}}.",
            f"This work is licensed under a Creative Commons {{{_kind} {_version}}} {_scope} License."]
