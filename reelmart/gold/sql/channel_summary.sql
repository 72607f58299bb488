SELECT * FROM channel_rows
