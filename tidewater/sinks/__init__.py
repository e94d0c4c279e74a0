"""Writers: hourly text folders, exactly-once batch folders, JDBC tables with atomic
batches, message-topic records and the console."""
