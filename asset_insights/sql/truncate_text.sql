SELECT request_id, substring(comments, 1, 499) AS comments FROM cur
