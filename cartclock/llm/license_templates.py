"""Names and standard notices of common public licenses."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license text to search for. Exact templates must match word for word; others may match partially."""

    label: str
    text: str
    exact: bool = False


LICENSE_NAMES = (
    Template("gpl", "GNU General Public License", exact=True),
    Template("apache", "Apache License", exact=True),
    Template("cc-by", "CC BY", exact=True),
    Template("mit", "MIT License", exact=True),
)

# Names that specify a license's version or restrictions, plus names of additional licenses.
SPECIFIC_NAMES = (
    Template("gpl-2.0", "GNU General Public License, version 2", exact=True),
    Template("gpl-3.0", "GNU General Public License, version 3", exact=True),
    Template("lgpl", "GNU Lesser General Public License", exact=True),
    Template("agpl", "GNU Affero General Public License", exact=True),
    Template("apache-2.0", "Apache License, Version 2.0", exact=True),
    Template("mpl", "Mozilla Public License", exact=True),
    Template("cc-by-nc", "CC BY-NC", exact=True),
    Template("cc-by-nd", "CC BY-ND", exact=True),
    Template("cc-by-sa", "CC BY-SA", exact=True),
)

# The standard file header recommended by the GNU licenses.
_GNU_NOTICE = """
    This {work} is free software: you can redistribute it and/or modify it under the terms of the {name} as
    published by the Free Software Foundation, either version {version} of the License, or (at your option) any
    later version. This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
    without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name}
    for more details."""

# The grant and first two conditions shared by the BSD licenses.
_BSD_GRANT = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met: Redistributions of source code must retain the above copyright notice, this
    list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above
    copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""

# The grant clause or file header of each license, as officially published.
LICENSE_NOTICES = (
    Template(
        "gpl-2.0",
        _GNU_NOTICE.format(
            work="program", name="GNU General Public License", version="2"
        ),
    ),
    Template(
        "gpl-3.0",
        _GNU_NOTICE.format(
            work="program", name="GNU General Public License", version="3"
        ),
    ),
    Template(
        "lgpl",
        _GNU_NOTICE.format(
            work="library", name="GNU Lesser General Public License", version="2.1"
        ),
    ),
    Template(
        "agpl",
        _GNU_NOTICE.format(
            work="program", name="GNU Affero General Public License", version="3"
        ),
    ),
    Template("bsd-2-clause", _BSD_GRANT),
    Template(
        "bsd-3-clause",
        f"""{_BSD_GRANT} Neither the name of the copyright holder nor the names of its contributors may be used to
        endorse or promote products derived from this software without specific prior written permission.""",
    ),
    Template(
        "apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
        software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS
        OF ANY KIND, either express or implied. See the License for the specific language governing permissions and
        limitations under the License.""",
    ),
    Template(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all copies
        or substantial portions of the Software.""",
    ),
    Template(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    Template(
        "mpl",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    ),
    Template(
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
        for any purpose, commercial or non-commercial, and by any means.""",
    ),
)

TEMPLATES = LICENSE_NAMES + SPECIFIC_NAMES + LICENSE_NOTICES
