"""Wordings of licence notices: short ones, standard headers and paragraphs of the full texts."""

from __future__ import annotations

_WARRANTY = "WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."


def _gnu(name: str, subject: str = "This program", version: str = "3") -> list[str]:
    return [f"This work is licensed under the GNU {name}, version {version}.",
            f"Licensed under the GNU {name}, version {version} or later.",
            f"{subject} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by the "
            f"Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
            f"You should have received a copy of the GNU {name} along with {subject.lower()}."]


TEMPLATES = {
    "Apache": ["Licensed under the Apache License, Version 2.0.",
               'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
               'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" '
               "BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."],
    "MIT": ["Released under the MIT License.", "This software is licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
            '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, '
            "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
            "furnished to do so, subject to the following conditions:",
            "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."],
    "BSD": ["Licensed under the BSD 3-Clause License.", "Released under the BSD License.", "Licensed under the BSD 2-Clause License.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
            "conditions are met:",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
            "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
            "in the documentation and/or other materials provided with the distribution.",
            "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
            "from this software without specific prior written permission."],
    "GPL": ["This work is licensed under the GNU General Public License, version 3.",
            "Licensed under the GNU General Public License, version 2 or later.", "Licensed under the GPL.",
            *_gnu("General Public License"), f"This program is distributed in the hope that it will be useful, but {_WARRANTY}"],
    "LGPL": ["Licensed under the LGPL.", *_gnu("Lesser General Public License", "This library")],
    "AGPL": ["Licensed under the AGPL.", *_gnu("Affero General Public License")],
    "MPL": ["This file is subject to the terms of the Mozilla Public License, version 2.0.",
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
            "If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."],
    "ISC": ["Licensed under the ISC License.",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided "
            "that the above copyright notice and this permission notice appear in all copies."],
    "Unlicense": ["Released under the Unlicense.", "This is free and unencumbered software released into the public domain.",
                  "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a "
                  "compiled binary, for any purpose, commercial or non-commercial, and by any means."],
    "CC0": ["Licensed under CC0 1.0.", "This work is dedicated to the public domain under CC0 1.0 Universal.",
            "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."],
    "CC-BY": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "all rights reserved": ["All rights reserved."],
}

# Names of the licences in machine-readable notices.
SPDX = {
    "Apache": ["Apache-2.0"], "MIT": ["MIT"], "BSD": ["BSD-3-Clause", "BSD-2-Clause"], "GPL": ["GPL-3.0-or-later", "GPL-2.0-only"],
    "LGPL": ["LGPL-3.0-or-later", "LGPL-2.1-only"], "AGPL": ["AGPL-3.0-or-later"], "MPL": ["MPL-2.0"], "ISC": ["ISC"], "Unlicense": ["Unlicense"],
    "CC0": ["CC0-1.0"], "CC-BY": ["CC-BY-4.0"], "CC-BY-SA": ["CC-BY-SA-4.0"], "CC-BY-NC": ["CC-BY-NC-4.0"],
}

# Notices of families without templates.
UNKNOWN = "unknown"

# Sentences with words or pairs of notices that are none.
NO_NOTICES = [
    "They waited under the bridge for any of the others to return.", "All rights of way are shown on the map.", "The software is easy to use.",
    "All rights belong to the family.", "She asked for permission to leave the room.", "Her driving licence is in the car.",
    "The terms of the treaty were published by the ministry.", "You should have received a letter by now.", "It is distributed in the north of the country.",
    "The public has a right to copy of the report.", "He is free to go.", "This work is hard.", "In the end the owner has waived the fee.",
    "Subject to the weather, the following conditions are met in most years.", "The warranty of the washing machine ended in June.",
]

# Other wordings, which training leaves out: the acceptance bar is set so that they are still recognised.
HELD_OUT = {
    "Apache": "This project is distributed under the Apache License 2.0.",
    "MIT": "The code is available under the terms of the MIT License.",
    "BSD": "You may use this file under the terms of the BSD License.",
    "GPL": "This module is distributed under the GNU General Public License.",
    "MPL": "The source is available under the Mozilla Public License.",
}
