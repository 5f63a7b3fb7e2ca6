"""Templates for common licences and notices, keyed by the name reported in scan results.

Names have the format ``<SPDX identifier>:<form>``, where the form is the full text, a file header or a notice.
"""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""

_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{name} Public License as published by the Free Software Foundation, either version {version} of the License, or (at
your option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY
WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU
{name} Public License for more details."""

_GNU_NOTICE = "Licensed under the GNU {name} Public License, version {version}."

_GNU_LICENSES = {
    "GPL-2.0": {"name": "General", "version": "2"},
    "GPL-3.0": {"name": "General", "version": "3"},
    "LGPL-3.0": {"name": "Lesser General", "version": "3"},
    "AGPL-3.0": {"name": "Affero General", "version": "3"},
}

_CREATIVE_COMMONS_TERMS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")

LICENSE_TEMPLATES = {
    "MIT:text": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all
        copies or substantial portions of the Software.""",
    "MIT:notice": "Released under the MIT License.",
    "Apache-2.0:header": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
        software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
        CONDITIONS OF ANY KIND, either express or implied.""",
    "Apache-2.0:notice": "Licensed under the Apache License, Version 2.0.",
    "BSD-2-Clause:text": _BSD_CONDITIONS,
    "BSD-3-Clause:text": f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT}",
    "ISC:text": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
        fee is hereby granted, provided that the above copyright notice and this permission notice appear in all
        copies.""",
    "MPL-2.0:header": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "Unlicense:notice": "This is free and unencumbered software released into the public domain.",
    "LicenseRef-Proprietary:notice": "All rights reserved.",
    **{
        f"{name}:header": _GNU_HEADER.format(**fields)
        for name, fields in _GNU_LICENSES.items()
    },
    **{
        f"{name}:notice": _GNU_NOTICE.format(**fields)
        for name, fields in _GNU_LICENSES.items()
    },
    **{
        f"CC-{terms}-4.0:notice": f"Licensed under CC {terms} 4.0."
        for terms in _CREATIVE_COMMONS_TERMS
    },
}
