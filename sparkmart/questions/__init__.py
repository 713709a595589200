"""Answer analysts' natural-language questions using result tables, profiles and article search."""
