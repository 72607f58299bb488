SELECT media_id, endpoint, start_date, end_date, page, outcome, final_status, tries, wait_secs FROM requests
