"""Templates for detecting the names and standard notices of common licenses."""

from outskirts.llm.licenses import Template

NOTICE_MIN_SCORE = 0.7

# Generic names of four license families.
LICENSE_FAMILIES = (
    Template("gpl", "GNU General Public License"),
    Template("apache", "Apache License"),
    Template("cc-by", "CC BY"),
    Template("mit", "MIT License"),
)

# Names that identify a specific version or set of terms.
LICENSE_VARIANTS = (
    Template("gpl-2.0", "GNU General Public License, version 2"),
    Template("gpl-3.0", "GNU General Public License, version 3"),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("agpl", "GNU Affero General Public License"),
    Template("apache-2.0", "Apache License, Version 2.0"),
    Template("mpl", "Mozilla Public License"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc0", "CC0 1.0 Universal"),
    Template("all-rights-reserved", "All rights reserved"),
)

# The opening words of each license's standard notice.
LICENSE_NOTICES = tuple(
    Template(label, text, NOTICE_MIN_SCORE)
    for label, text in {
        "gpl-notice": "This program is free software: you can redistribute it and/or modify it under the terms of "
        "the GNU General Public License as published by the Free Software Foundation",
        "apache-notice": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
        "mit-notice": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
        'and associated documentation files (the "Software"), to deal in the Software without restriction',
        "bsd-notice": "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        "isc-notice": "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        "mpl-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
        "unlicense-notice": "This is free and unencumbered software released into the public domain",
        "cc-notice": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    }.items()
)

DEFAULT_TEMPLATES = (*LICENSE_FAMILIES, *LICENSE_VARIANTS, *LICENSE_NOTICES)
