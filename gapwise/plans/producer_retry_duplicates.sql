-- Message texts carried by two or more distinct records.
SELECT msg_value,
       count(DISTINCT (msg_partition, msg_offset)) AS copies,
       count(DISTINCT msg_partition) AS partitions,
       min(msg_time) AS first_msg_time,
       max(msg_time) AS last_msg_time
FROM topic_messages
WHERE msg_value IS NOT NULL
GROUP BY msg_value
HAVING count(DISTINCT (msg_partition, msg_offset)) >= 2
