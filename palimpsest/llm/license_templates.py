"""Licence texts to scan for, by short identifier."""

TEMPLATES = {
    "Apache-2.0 (statement)": "Licensed under the Apache License, Version 2.0.",
    "MIT (statement)": "Released under the MIT License.",
    "GPL-3.0 (statement)": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0 (statement)": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0 (statement)": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0 (statement)": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished
to do so, subject to the following conditions: The above copyright notice and this permission notice
shall be included in all copies or substantial portions of the Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
CONDITIONS OF ANY KIND, either express or implied.""",
    "GPL-3.0-or-later": """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU General Public License as published by the Free Software Foundation, either version 3
of the License, or (at your option) any later version.""",
    "All rights reserved": "All rights reserved.",
    "BSD (statement)": "Released under the BSD License.",
    "BSD-2-Clause (statement)": "Released under the BSD 2-Clause License.",
    "BSD-3-Clause (statement)": "Released under the BSD 3-Clause License.",
    "ISC (statement)": "Released under the ISC License.",
    "MPL-2.0 (statement)": "Licensed under the Mozilla Public License, version 2.0.",
    "BSL-1.0 (statement)": "Distributed under the Boost Software License, Version 1.0.",
    "GPL-2.0 (statement)": "This work is licensed under the GNU General Public License, version 2.",
    "LGPL-2.1 (statement)": "This work is licensed under the GNU Lesser General Public License, version 2.1.",
    "LGPL-3.0 (statement)": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "AGPL-3.0 (statement)": "This work is licensed under the GNU Affero General Public License, version 3.",
    "CC-BY-4.0 (short statement)": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0 (short statement)": "Licensed under CC BY-SA 4.0.",
    "CC-BY-ND-4.0 (short statement)": "Licensed under CC BY-ND 4.0.",
    "CC-BY-NC-SA-4.0 (short statement)": "Licensed under CC BY-NC-SA 4.0.",
    "CC-BY-NC-ND-4.0 (short statement)": "Licensed under CC BY-NC-ND 4.0.",
    "CC-BY-ND-4.0 (long statement)": """This work is licensed under a Creative Commons
Attribution-NoDerivatives 4.0 International License.""",
    "CC-BY-NC-4.0 (long statement)": """This work is licensed under a Creative Commons
Attribution-NonCommercial 4.0 International License.""",
    "CC-BY-NC-SA-4.0 (long statement)": """This work is licensed under a Creative Commons
Attribution-NonCommercial-ShareAlike 4.0 International License.""",
    "CC-BY-NC-ND-4.0 (long statement)": """This work is licensed under a Creative Commons
Attribution-NonCommercial-NoDerivatives 4.0 International License.""",
    "CC0-1.0 (statement)": "Licensed under CC0 1.0.",
    "CC0-1.0 (title)": "CC0 1.0 Universal",
    "GPL-2.0 (title)": "GNU General Public License Version 2, June 1991",
    "GPL-3.0 (title)": "GNU General Public License Version 3, 29 June 2007",
    "LGPL-2.1 (title)": "GNU Lesser General Public License Version 2.1, February 1999",
    "LGPL-3.0 (title)": "GNU Lesser General Public License Version 3, 29 June 2007",
    "AGPL-3.0 (title)": "GNU Affero General Public License Version 3, 19 November 2007",
    "MPL-2.0 (title)": "Mozilla Public License Version 2.0",
    "Apache-2.0 (title)": "Apache License Version 2.0, January 2004",
    "BSD-2-Clause": """Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in binary
form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution.""",
    "BSD-3-Clause": """Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in binary
form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution. Neither the name of the copyright
holder nor the names of its contributors may be used to endorse or promote products derived from this
software without specific prior written permission.""",
    "GPL-2.0-only": """This program is free software; you can redistribute it and/or modify it under the
terms of the GNU General Public License version 2 as published by the Free Software Foundation.""",
    "GPL-2.0-or-later": """This program is free software; you can redistribute it and/or modify it under the
terms of the GNU General Public License as published by the Free Software Foundation; either version 2
of the License, or (at your option) any later version.""",
    "LGPL-2.1-or-later": """This library is free software; you can redistribute it and/or modify it under the
terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1
of the License, or (at your option) any later version.""",
    "LGPL-3.0-or-later": """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3
of the License, or (at your option) any later version.""",
    "AGPL-3.0-or-later": """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3
of the License, or (at your option) any later version.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    "CC0-1.0": """To the extent possible under law, the author has waived all copyright and related or
neighboring rights to this work.""",
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to
copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a
compiled binary, for any purpose, commercial or non-commercial, and by any means.""",
    "Zlib": """Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions""",
    "EPL-2.0": """This program and the accompanying materials are made available under the terms of the
Eclipse Public License 2.0""",
}

# Identifiers as they stand in the licence line of a source file.
SPDX_IDENTIFIERS = """
0BSD AGPL-3.0 AGPL-3.0-only AGPL-3.0-or-later Apache-2.0 BSD-2-Clause BSD-3-Clause BSL-1.0 CC-BY-4.0 CC-BY-SA-4.0
CC0-1.0 EPL-2.0 GPL-2.0 GPL-2.0-only GPL-2.0-or-later GPL-3.0 GPL-3.0-only GPL-3.0-or-later ISC LGPL-2.1 LGPL-2.1-only
LGPL-2.1-or-later LGPL-3.0 LGPL-3.0-only LGPL-3.0-or-later MIT MPL-2.0 Unlicense Zlib
""".split()
TEMPLATES |= {f"{name} (SPDX line)": f"SPDX-License-Identifier: {name}" for name in SPDX_IDENTIFIERS}

# Short names, written apart or together.
TEMPLATES |= {f"{kind}-{version} (short name{note})": f"{kind}{gap}v{version.removesuffix('.0')}"
              for kind, version in [("GPL", "2.0"), ("GPL", "3.0"), ("LGPL", "2.1"), ("LGPL", "3.0"), ("AGPL", "3.0")]
              for gap, note in [(" ", ""), ("", ", one word")]}
