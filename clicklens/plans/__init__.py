"""Jobs: one function per report, taking the session and the folder of tables, plus the batch layer."""
