"""Made-up texts that every operator must take: missing, empty, wordless, very long and unusual ones."""

ODD_TEXTS = [None, "", " \n\t ", "...", "a", "x" * 600_000, "İstanbul K é", "one two three four five"]
