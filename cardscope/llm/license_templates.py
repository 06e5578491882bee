"""Text templates for license detection."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license ``label`` and the ``text`` that identifies it. Matching ignores case and punctuation."""

    label: str
    text: str


# The names of the three most common license families.
BASE_PHRASES = (
    LicenseTemplate("mit", "mit license"),
    LicenseTemplate("apache", "apache license"),
    LicenseTemplate("gpl", "general public license"),
)

# Other names, short notices and SPDX identifiers.
LICENSE_NAMES = (
    LicenseTemplate("lgpl", "lesser general public license"),
    LicenseTemplate("agpl", "affero general public license"),
    LicenseTemplate("mpl", "mozilla public license"),
    LicenseTemplate("epl", "eclipse public license"),
    LicenseTemplate("bsd", "bsd license"),
    LicenseTemplate("bsd", "BSD-2-Clause"),
    LicenseTemplate("bsd", "BSD-3-Clause"),
    LicenseTemplate("isc", "isc license"),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate("apache", "SPDX-License-Identifier: Apache"),
    LicenseTemplate("gpl", "SPDX-License-Identifier: GPL"),
    LicenseTemplate("cc-by", "CC BY 3.0"),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by", "Creative Commons Attribution 4.0"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate("proprietary", "All rights reserved"),
)

# Grant clauses from the published license texts and standard file headers.
LICENSE_NOTICES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software",
    ),
    LicenseTemplate(
        "apache",
        "You may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0. Unless required by applicable law or agreed to in writing, "
        'software distributed under the License is distributed on an "AS IS" BASIS',
    ),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    LicenseTemplate(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary",
    ),
)

TEMPLATES = (*BASE_PHRASES, *LICENSE_NAMES, *LICENSE_NOTICES)
