SELECT * FROM decoded_messages WHERE source_name = 'payment_messages'
