SELECT nullif(message, '') AS message, source FROM messages
