FROM ${collect_matches}
