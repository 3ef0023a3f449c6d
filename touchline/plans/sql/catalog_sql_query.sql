SELECT * EXCLUDE (played) FROM ${uncut_all_time_table}
