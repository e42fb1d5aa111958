"""Text templates that the licence scan uses to detect common public licences."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A licence notice. A match needs all ``required`` phrases and no ``excluded`` phrase nearby."""

    label: str
    text: str
    required: tuple[str, ...] = ()
    excluded: tuple[str, ...] = ()


# Licence names that match wherever their words appear consecutively.
BASE_PHRASES = (
    Template("mit", "mit license"),
    Template("apache", "apache license"),
    Template("gpl", "general public license"),
)

# Standard licence notices, opening sentences and common short forms.
NOTICES = (
    Template("mit", "Released under the MIT License", ("under the mit",)),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction",
        ("free of charge", "without restriction"),
    ),
    Template(
        "apache",
        "Licensed under the Apache License, Version 2.0",
        ("under the apache",),
    ),
    Template(
        "gpl",
        "Licensed under the GNU General Public License, version",
        ("gnu general public",),
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
        ("gnu general public",),
    ),
    Template("lgpl", "GNU Lesser General Public License", ("lesser general public",)),
    Template("agpl", "GNU Affero General Public License", ("affero general public",)),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("mozilla public",),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("with or without fee",),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
    Template("cc0", "CC0 1.0 Universal", ("cc0 1 0",)),
    Template(
        "cc-by", "Licensed under CC BY 4.0", ("cc by",), ("by nc", "by nd", "by sa")
    ),
    Template("cc-by-nc", "Licensed under CC BY-NC 4.0", ("cc by nc",)),
    Template("cc-by-nd", "Licensed under CC BY-ND 4.0", ("cc by nd",)),
    Template("cc-by-sa", "Licensed under CC BY-SA 4.0", ("cc by sa",)),
    Template(
        "cc-by",
        "Creative Commons Attribution 4.0 International License",
        ("creative commons attribution",),
        ("noncommercial", "noderivatives", "sharealike"),
    ),
    Template(
        "cc-by-nc", "Creative Commons Attribution-NonCommercial", ("noncommercial",)
    ),
    Template(
        "cc-by-nd", "Creative Commons Attribution-NoDerivatives", ("noderivatives",)
    ),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike", ("sharealike",)),
    Template("proprietary", "All rights reserved", ("all rights reserved",)),
)
