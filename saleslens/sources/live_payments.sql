SELECT * FROM decoded_messages WHERE source_name = 'live_messages'
