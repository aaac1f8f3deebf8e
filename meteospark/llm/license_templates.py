"""Text templates for detecting common licenses.

Each entry pairs an SPDX identifier with a standard notice or an excerpt from the license text. Words in braces
distinguish a license from similar ones and are all required for a match.
"""

_BSD_CONDITIONS = """
    {Redistribution} and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met: Redistributions of source code must retain the above copyright notice, this
    list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above
    copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""

_BSD_ENDORSEMENT = """
    Neither the name of the copyright holder nor the names of its contributors may be used to {endorse} or promote
    products derived from this software without specific prior written permission."""

_APACHE_HEADER = """
    Licensed under the {Apache} License, Version {2}.0 (the "License"); you may not use this file except in
    compliance with the License. You may obtain a copy of the License at"""

_MIT_GRANT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation
    the rights to use, copy, modify, merge, publish, distribute, {sublicense}, and/or sell copies of the Software,
    and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
    copyright notice and this permission notice shall be included in all copies or substantial portions of the
    Software."""

_ISC_GRANT = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without {fee} is hereby
    granted, provided that the above copyright notice and this permission notice appear in all copies."""

_GNU_NOTICE = "Licensed under the %s Public License, version {%s}"

_GNU_HEADER = """
    This program is free software: you can redistribute it and/or modify it under the terms of the %s Public License
    as published by the Free Software Foundation, either version {%s} of the License"""

_GNU_LICENSES = {
    "GPL-2.0": ("{GNU} General", "2"),
    "GPL-3.0": ("{GNU} General", "3"),
    "LGPL-2.1": ("{GNU Lesser} General", "2.1"),
    "LGPL-3.0": ("{GNU Lesser} General", "3"),
    "AGPL-3.0": ("{GNU Affero} General", "3"),
}

_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

TEMPLATES = (
    ("Apache-2.0", "Licensed under the {Apache} License, Version {2}.0"),
    ("Apache-2.0", _APACHE_HEADER),
    ("MIT", "Released under the {MIT License}"),
    ("MIT", _MIT_GRANT),
    ("ISC", _ISC_GRANT),
    ("BSD-2-Clause", _BSD_CONDITIONS),
    ("BSD-3-Clause", _BSD_CONDITIONS + _BSD_ENDORSEMENT),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the {Mozilla} Public License, v. {2}.0",
    ),
    (
        "Unlicense",
        "This is free and {unencumbered} software released into the {public domain}",
    ),
    ("CC0-1.0", "{CC0} 1.0 Universal"),
    ("LicenseRef-All-Rights-Reserved", "{All rights reserved}"),
    *(
        (name, template % args)
        for name, args in _GNU_LICENSES.items()
        for template in (_GNU_NOTICE, _GNU_HEADER)
    ),
    *(
        (f"CC-{terms}-4.0", f"Licensed under {{CC {terms} 4.0}}")
        for terms in _CREATIVE_COMMONS_TERMS
    ),
    *(
        (
            f"CC-{terms}-4.0",
            f"Licensed under a {{Creative Commons {title} 4.0}} International License",
        )
        for terms, title in _CREATIVE_COMMONS_TERMS.items()
    ),
)
