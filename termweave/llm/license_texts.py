"""Phrases and templates for the license scanner. Matching ignores case and punctuation."""

# Maps each license name to the label assigned when it is mentioned.
LICENSE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Standard texts and file headers of common licenses, as published by their stewards.
MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."""
MIT_DISCLAIMER = """The Software is provided "as is", without warranty of any kind, express or implied, including but
not limited to the warranties of merchantability, fitness for a particular purpose and noninfringement. In no event
shall the authors or copyright holders be liable for any claim, damages or other liability, whether in an action of
contract, tort or otherwise, arising from, out of or in connection with the Software or the use or other dealings in
the Software."""
APACHE_GRANT = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""
APACHE_DISCLAIMER = """Unless required by applicable law or agreed to in writing, software distributed under the
License is distributed on an "as is" basis, without warranties or conditions of any kind, either express or implied.
See the License for the specific language governing permissions and limitations under the License."""
GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."""
GNU_DISCLAIMER = """This program is distributed in the hope that it will be useful, but without any warranty; without
even the implied warranty of merchantability or fitness for a particular purpose. See the {name} for more details."""
BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""
ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""
UNLICENSE_GRANT = """This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
for any purpose, commercial or non-commercial, and by any means."""

GNU_NAMES = {
    "gpl": "GNU General Public License",
    "lgpl": "GNU Lesser General Public License",
    "agpl": "GNU Affero General Public License",
}
CREATIVE_COMMONS_NAMES = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

LICENSE_TEMPLATES = (
    ("mit", MIT_GRANT),
    ("mit", f"{MIT_GRANT} {MIT_DISCLAIMER}"),
    ("mit", "under the MIT License"),
    ("apache", APACHE_GRANT),
    ("apache", f"{APACHE_GRANT} {APACHE_DISCLAIMER}"),
    ("apache", "under the Apache License"),
    *((label, GNU_HEADER.format(name=name)) for label, name in GNU_NAMES.items()),
    *(
        (label, f"{GNU_HEADER} {GNU_DISCLAIMER}".format(name=name))
        for label, name in GNU_NAMES.items()
    ),
    *((label, f"under the {name}") for label, name in GNU_NAMES.items()),
    ("bsd-2-clause", BSD_GRANT),
    ("bsd-3-clause", f"{BSD_GRANT} {BSD_ENDORSEMENT}"),
    ("isc", ISC_GRANT),
    ("mpl", MOZILLA_HEADER),
    ("mpl", "under the Mozilla Public License"),
    ("unlicense", UNLICENSE_GRANT),
    *((label, f"licensed under {label}") for label in CREATIVE_COMMONS_NAMES),
    *(
        (label, f"licensed under a Creative Commons {name} 4.0 International License")
        for label, name in CREATIVE_COMMONS_NAMES.items()
    ),
    ("all-rights-reserved", "All rights reserved"),
)
