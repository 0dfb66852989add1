SELECT * FROM ${final_thread_status}
