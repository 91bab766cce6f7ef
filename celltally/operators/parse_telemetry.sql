SELECT msg_partition, msg_offset, timestamp, id, antenna_id, bytes, app FROM parsed_messages
