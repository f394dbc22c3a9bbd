"""Default phrases and templates for license detection."""

# Phrases matched as exact word sequences, mapped to their license labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Standard one-line notices and opening sentences of public licenses, mapped to their license labels.
TEMPLATES = {
    "under the MIT License": "mit",
    (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction"
    ): "mit",
    "under the Apache License, Version 2.0": "apache-2.0",
    "SPDX-License-Identifier: Apache-2.0": "apache-2.0",
    "SPDX-License-Identifier: MIT": "mit",
    "under the BSD License": "bsd",
    (
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met"
    ): "bsd",
    (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
        "fee is hereby granted"
    ): "isc",
    "under the GNU General Public License": "gpl",
    "under the GNU General Public License, version 2": "gpl-2.0",
    "under the GNU General Public License, version 3": "gpl-3.0",
    "under the GNU Lesser General Public License": "lgpl",
    "under the GNU Affero General Public License": "agpl",
    "under the GNU Free Documentation License": "gfdl",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2.0",
    "Creative Commons Attribution License": "cc-by",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "Creative Commons Attribution-NoDerivatives": "cc-by-nd",
    "under CC BY-SA": "cc-by-sa",
    "under CC BY-NC": "cc-by-nc",
    "under CC BY-ND": "cc-by-nd",
    "CC0 1.0 Universal": "cc0",
    "This is free and unencumbered software released into the public domain": "unlicense",
    (
        "No part of this publication may be reproduced or transmitted in any form or by any means without "
        "the prior written permission"
    ): "reserved",
}
