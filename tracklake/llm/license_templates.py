"""The license notices that are looked for by default: full texts, standard headers and short forms."""

from __future__ import annotations

from pathlib import Path

#: Sentences that projects and works carry, by license.
HEADERS = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at'),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"),
    ("MPL-1.1", 'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use this file except in compliance with the License.'),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at"),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("CC0-1.0", "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide."),
)

#: The GNU headers differ in the kind of work, the license's name and the version alone.
_GNU = "{work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software Foundation, {version} of the License"
_GNU_NAMES = (
    ("GPL", "General Public License", ("1", "2", "3")), ("LGPL", "Library General Public License", ("2",)),
    ("LGPL", "Lesser General Public License", ("2.1", "3")), ("AGPL", "Affero General Public License", ("3",)),
)

#: Names that follow words like "licensed under the".
NAMES = (
    ("MIT", "MIT License"), ("ISC", "ISC License"), ("Apache-2.0", "Apache License 2.0"), ("Apache-2.0", "Apache License, Version 2.0"), ("Apache-2.0", "Apache 2.0 License"),
    ("BSD", "BSD License"), ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-2-Clause", "2-Clause BSD License"), ("BSD-2-Clause", "Simplified BSD License"),
    ("BSD-3-Clause", "BSD 3-Clause License"), ("BSD-3-Clause", "3-Clause BSD License"), ("BSD-3-Clause", "New BSD License"), ("BSD-3-Clause", "Modified BSD License"),
    ("MPL-2.0", "Mozilla Public License 2.0"), ("MPL-2.0", "Mozilla Public License, Version 2.0"), ("MPL-2.0", "Mozilla Public License, v. 2.0"), ("MPL-1.1", "Mozilla Public License, Version 1.1"),
    ("EPL-2.0", "Eclipse Public License 2.0"), ("EPL-1.0", "Eclipse Public License 1.0"), ("BSL-1.0", "Boost Software License 1.0"), ("Zlib", "zlib License"), ("Unlicense", "Unlicense"),
    ("CC0-1.0", "CC0 1.0 Universal"), ("CC0-1.0", "Creative Commons Zero v1.0 Universal"), ("GFDL-1.2", "GNU Free Documentation License, Version 1.2"), ("GFDL-1.3", "GNU Free Documentation License, Version 1.3"),
)
_VERBS = ("licensed", "released", "distributed", "available", "provided", "published")
_CREATIVE_COMMONS = (
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-ND", "Attribution-NoDerivs"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivs"),
)


def _gnu() -> list[tuple[str, str]]:
    found = []
    for short, name, versions in _GNU_NAMES:
        for version in versions:
            license = f"{short}-{version if '.' in version else version + '.0'}"
            for work in ("This program", "This library"):
                found += [(license, _GNU.format(work=work, name=name, version=which)) for which in (f"either version {version}", f"version {version}")]
            found += _short(license, f"GNU {name}, version {version}") + _short(license, f"GNU {name} v{version}") + _short(license, f"GNU {short} v{version}") + _short(license, f"{short}v{version} license")
        found += _short(short, f"GNU {name}")
    return found


def _short(license: str, name: str) -> list[tuple[str, str]]:
    return [(license, f"{verb} under the {name}") for verb in _VERBS] + [(license, f"under the terms of the {name}")]


def _creative_commons() -> list[tuple[str, str]]:
    found = []
    for short, name in _CREATIVE_COMMONS:
        for version in ("2.0", "2.5", "3.0", "4.0"):
            license, realm = f"CC-{short}-{version}", {"4.0": "International ", "3.0": "Unported "}.get(version, "")
            for verb in _VERBS:
                found += [(license, f"{verb} under {x}") for x in (f"CC {short} {version}", f"a CC {short} {version} license", f"the CC {short} {version} license")]
                found += [(license, f"{verb} under {x} Creative Commons {name} {version} {realm}License") for x in ("a", "the")]
    return found


def notices() -> list[tuple[str, str]]:
    """``license, notice`` of all templates. Files of full texts are named by their license, up to an underscore."""
    full = [(path.stem.split("_")[0], path.read_text()) for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))]
    short = [x for license, name in NAMES for x in _short(license, name)]
    return list(dict.fromkeys([*HEADERS, *_gnu(), *short, *_creative_commons(), *full]))
